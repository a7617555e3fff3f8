"""Reusable, dataset-agnostic DataFrame operators."""
