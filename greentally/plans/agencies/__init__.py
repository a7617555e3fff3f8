"""Jobs for the monthly indicators reported by city agencies, such as lane miles and fleet size."""
