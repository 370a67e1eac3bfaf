"""Ready-made jobs. Each takes a SparkSession and the folder holding the
tables (``<name>.parquet``) and returns the result as a DataFrame."""
