"""Readers for raw tables, their metadata, and open-data portal responses."""
