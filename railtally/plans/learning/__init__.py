"""Backtests of the machine learning models."""
