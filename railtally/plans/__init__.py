"""Predefined queries over a recorded dataset.

Each query takes a Spark session and the dataset directory, and passes the dataset's tables to the
library. Queries that write data use a temporary lake and return the output read back from it, so
they act as dry runs of the real jobs and never modify the dataset.

Queries that can be expressed in SQL have a `.sql` file of the same name in their package. It targets
DuckDB in a UTC session and is written independently of the Spark code. Tests compare the two results.
"""
