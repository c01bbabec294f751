"""Named jobs and reports. Each takes a Spark session and the folder holding the tables.

Modules that can state their result in SQL keep that SQL beside the job as a constant
(for DuckDB, with the tables registered as views under their names); the tests run both
and compare.
"""
