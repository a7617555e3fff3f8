"""Spark pipelines that turn raw open data into validated, publishable environmental indicators."""

__version__ = "0.1.0"
