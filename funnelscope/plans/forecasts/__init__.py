"""Forecasting jobs that fit models to historical data."""
