"""Greenhouse gas inventory jobs. Values are in tonnes of CO2 equivalent."""
