"""Data quality checks and audits for every stage from the feed to the fact table."""
