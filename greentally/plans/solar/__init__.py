"""Solar installations and the city's capacity goal."""
