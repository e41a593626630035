"""Named jobs of the click aggregator.

Each job takes a Spark session and the folder holding the tables (or input
and output paths, for the standalone jobs) and returns its result as a
DataFrame. Where a job's result can be stated in plain SQL, the SQL sits
beside it as a constant ending in ``_SQL``; it is written for DuckDB over the
same tables and serves as an independent check of the Spark plan.
"""
