"""Data quality audits for raw tables: keys, accepted values, join coverage and key skew."""
