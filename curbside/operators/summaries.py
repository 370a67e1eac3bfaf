"""Stored daily summaries of the message archive, which reports read instead of messages.

A summary holds plain counts and a sketch of the plates seen in violations. Summaries of several days merge into the one of the
whole span without looking at a message again, distinct plates included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.text import parse_event_time
from curbside.operators.messages import is_alert, is_violation
from curbside.sources.archive import read_parquet_or_empty

# Log2 of a sketch's number of cells: a standard error of 0.6 % and at most 16 KB.
SKETCH_BITS = 14
COUNTS = ["n_messages", "n_alerts", "n_violations"]
SUMMARY_SCHEMA = T.StructType(
    [*[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("plates", T.BinaryType()), T.StructField("message_day", T.DateType())]
)


def summarise_days(messages: DataFrame) -> DataFrame:
    """One summary per day of the messages' own time; messages without a valid time share a null day."""
    plate = F.when(is_violation() & (F.col("plateId") != ""), F.col("plateId"))
    return (
        messages.withColumn("message_day", parse_event_time(F.col("timestamp")).cast("date"))
        .groupBy("message_day")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if(is_alert()).alias("n_alerts"),
            F.count_if(is_violation()).alias("n_violations"),
            F.hll_sketch_agg(plate, SKETCH_BITS).alias("plates"),
        )
        .select(*SUMMARY_SCHEMA.fieldNames())
    )


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The stored summaries, one row per day."""
    return read_parquet_or_empty(spark, store, SUMMARY_SCHEMA)


def add_messages(messages: DataFrame, store: str) -> None:
    """Add new messages to the summaries in the folder ``store``, each to the one of its day.

    Only summaries of days that the messages belong to are read and written again; days are folders, swapped in when
    all are written. Messages must be added once.
    """
    spark = messages.sparkSession
    # Kept, since both the days to read and the merge need it; it has one row per day.
    new = summarise_days(messages).persist()
    try:
        days = new.select("message_day")
        known = read_summaries(spark, store)
        touched = [r.message_day for r in days.collect()]
        same_day = F.col("message_day").isin([d for d in touched if d]) | (F.lit(None in touched) & F.col("message_day").isNull())
        merged = (
            known.where(same_day)
            .unionByName(new)
            .groupBy("message_day")
            .agg(*[F.sum(c).alias(c) for c in COUNTS], F.hll_union_agg("plates").alias("plates"))
        )
        merged.select(*SUMMARY_SCHEMA.fieldNames()).coalesce(1).write.partitionBy("message_day").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(store)
    finally:
        new.unpersist()


def daily_report(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Counts per day and the distinct plates in violations of the ``days`` days that end with it.

    Made from stored summaries alone. Messages without a valid day form one row whose plates are its own.
    """
    span = F.when(F.col("message_day").isNotNull(), F.sequence("message_day", F.date_add("message_day", days - 1), F.expr("interval 1 day")))
    ends = F.explode(F.coalesce(span, F.array(F.lit(None).cast("date"))))
    seen = summaries.select(ends.alias("day"), "plates").groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("plates")).alias("n"))
    return summaries.join(seen, F.col("message_day").eqNullSafe(F.col("day"))).select(
        "message_day", *COUNTS, F.col("n").alias(f"n_plates_{days}_days")
    )
