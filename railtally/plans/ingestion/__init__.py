"""Dry runs of the publishing and landing jobs, and views of their intermediate stages."""
