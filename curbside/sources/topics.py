"""Topics: where message and alert records are published and read from.

A ``Topic`` is configuration. In production it names a Kafka topic and its
brokers and uses Spark's Kafka connector; otherwise it is a folder of Parquet
files holding topic records, read with Spark's file stream source. Both give
the same record columns: ``offset, partition, ingest_ts, key, value, topic,
headers``.

Reading starts from the earliest record; each streaming query keeps its own
progress in its own checkpoint, so several consumers can read one topic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.schema import RECORD_SCHEMA


@dataclass(frozen=True)
class Topic:
    """A named stream of ``(key, value)`` records.

    ``bootstrap_servers`` selects Kafka; otherwise ``path`` is a folder of
    Parquet record files, optionally narrowed to files named like
    ``file_name`` (a glob). ``records_per_file`` bounds file sizes when this
    package writes the folder, which lets a reader bound records per batch.
    """

    name: str
    path: str | None = None
    file_name: str | None = None
    bootstrap_servers: str | None = None
    records_per_file: int | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def kafka(cls, name: str, bootstrap_servers: str, **kafka_options: str) -> Topic:
        return cls(name=name, bootstrap_servers=bootstrap_servers, kafka_options=dict(kafka_options))

    @classmethod
    def files(
        cls, name: str, path: str, file_name: str | None = None, records_per_file: int | None = None
    ) -> Topic:
        return cls(name=name, path=path, file_name=file_name, records_per_file=records_per_file)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def _kafka_common(self) -> dict[str, str]:
        """Options for Spark's Kafka connector.

        Its own options are written in camel case (``minPartitions``) and pass unchanged; settings
        of the Kafka client are all lower case (``security.protocol``) and take a prefix.
        """
        options = {"kafka.bootstrap.servers": self.bootstrap_servers}
        for name, value in self.kafka_options.items():
            own = name.startswith("kafka.") or name != name.lower()
            options[name if own else f"kafka.{name}"] = value
        return options


def _from_kafka(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("offset"),
        F.col("partition"),
        F.col("timestamp").cast("timestamp_ntz").alias("ingest_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic"),
        F.col("headers"),
    )


def _file_reader(reader, topic: Topic):
    reader = reader.schema(RECORD_SCHEMA)
    if topic.file_name:
        reader = reader.option("pathGlobFilter", topic.file_name)
    return reader


def read_stream(
    spark: SparkSession, topic: Topic, max_records_per_batch: int | None = None
) -> DataFrame:
    """Subscribe to ``topic`` from its earliest record.

    ``max_records_per_batch`` bounds each micro-batch: Kafka's
    ``maxOffsetsPerTrigger``, or for a folder written with
    ``records_per_file`` the matching number of files per batch.
    """
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .options(**topic._kafka_common())
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("includeHeaders", "true")
            .option("failOnDataLoss", "true")
        )
        if max_records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_batch))
        return _from_kafka(reader.load())
    reader = _file_reader(spark.readStream, topic)
    if max_records_per_batch:
        if not topic.records_per_file or topic.records_per_file > max_records_per_batch:
            raise ValueError(
                "a file topic can only be paced when written with records_per_file "
                "no larger than the per-batch bound"
            )
        reader = reader.option("maxFilesPerTrigger", str(max_records_per_batch // topic.records_per_file))
    return reader.parquet(topic.path)


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every record currently in ``topic``, as a batch DataFrame."""
    if topic.is_kafka:
        raw = (
            spark.read.format("kafka")
            .options(**topic._kafka_common())
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("includeHeaders", "true")
            .load()
        )
        return _from_kafka(raw)
    return _file_reader(spark.read, topic).parquet(topic.path)


def _as_file_records(records: DataFrame, topic: Topic) -> DataFrame:
    headers = F.col("headers") if "headers" in records.columns else F.lit(None).cast(RECORD_SCHEMA["headers"].dataType)
    return records.select(
        F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("int").alias("partition"),
        F.localtimestamp().alias("ingest_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.lit(topic.name).alias("topic"),
        headers.alias("headers"),
    )


def _as_kafka_records(records: DataFrame) -> DataFrame:
    columns = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    if "headers" in records.columns:
        columns.append(F.col("headers"))
    return records.select(*columns)


def publish(records: DataFrame, topic: Topic) -> None:
    """Append batch ``records`` (``key``, ``value``, optional ``headers``) to ``topic``.

    A failed write fails the job.
    """
    if topic.is_kafka:
        (
            _as_kafka_records(records)
            .write.format("kafka")
            .options(**topic._kafka_common())
            .option("topic", topic.name)
            .save()
        )
        return
    writer = _as_file_records(records, topic).write.mode("append")
    if topic.records_per_file:
        writer = writer.option("maxRecordsPerFile", str(topic.records_per_file))
    writer.parquet(topic.path)


def publish_stream(
    records: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Continuously append streaming ``records`` to ``topic``.

    Progress is kept in ``checkpoint``; a failed write fails the query.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: all
    available data, then stop).
    """
    if topic.is_kafka:
        writer = (
            _as_kafka_records(records)
            .writeStream.format("kafka")
            .options(**topic._kafka_common())
            .option("topic", topic.name)
        )
    else:
        writer = _as_file_records(records, topic).writeStream.format("parquet").option("path", topic.path)
        if topic.records_per_file:
            writer = writer.option("maxRecordsPerFile", str(topic.records_per_file))
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
