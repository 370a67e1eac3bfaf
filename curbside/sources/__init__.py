"""Sources and sinks: topics, ticket CSV exports and the Parquet archive."""
