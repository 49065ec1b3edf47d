"""Readers and writers for topics, hour partitions, tables and recorded datasets."""
