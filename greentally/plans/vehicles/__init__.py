"""Vehicle registration jobs that track the shift from fossil fuel to electric vehicles."""
