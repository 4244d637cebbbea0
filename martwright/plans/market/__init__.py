"""Daily price bars: loads, indicators and market analyses."""
