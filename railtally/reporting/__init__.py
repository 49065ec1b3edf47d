"""Staging models, reporting models and dashboard metrics."""
