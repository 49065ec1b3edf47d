"""The fact table, its five reporting queries, and dashboard metrics."""
