"""Library tests and shared test helpers."""
