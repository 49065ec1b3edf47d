"""Dry runs of the jobs that load and maintain the warehouse tables."""
