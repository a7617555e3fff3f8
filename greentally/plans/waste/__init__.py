"""Waste collection jobs covering recycling and composting rates and report data quality."""
