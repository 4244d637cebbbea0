"""Batch forecasting for multiple time series."""
