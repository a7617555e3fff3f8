"""The city's counties, used to filter the statewide vehicle and solar project tables."""

CITY_COUNTIES = ("Bronx", "Kings", "New York", "Queens", "Richmond")
