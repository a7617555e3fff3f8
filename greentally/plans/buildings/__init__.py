"""Jobs on annual building energy filings: scores, grades, energy use and map layers."""
