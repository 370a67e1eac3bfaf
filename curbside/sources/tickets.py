"""Reading ticket CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 quoting: a quote inside a quoted cell is written twice.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
}


def scan_tickets(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read headed, comma-separated ticket exports.

    Columns are bound by header name (an explicit schema would bind by
    position); every cell is text unless ``infer`` is set, so plates such as
    ``007`` keep their leading zeros. Empty cells read as null; header names
    keep any trailing spaces. Malformed lines fail the read.
    """
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", str(infer).lower()).csv(path)
