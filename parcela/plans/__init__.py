"""Whole jobs.  Each public function takes a Spark session and the folder that
holds the input tables (``listings.parquet``, ``territories.parquet``,
``scrape_runs.parquet``) and returns the job's result as a DataFrame."""
