"""Resampling of documents toward a target distribution, by importance weights on hashed words.

Words are counted in buckets, once over the corpus and once over texts that show the target. What a bucket
gains is the log of how much more common it is in the target; a document weighs the mean gain of its words.
Adding Gumbel noise to the weights and taking the highest scores draws documents without replacement in
proportion to their weights. The cutoff is found by counting scores above points that close in on it, so no
task ever sorts the table; only the documents drawn are sorted, in ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.work import documents, map_batches, written

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# Points at which one job counts: four halvings of the range at a time.
POINTS = 15
# Features a task remembers the bucket of.
REMEMBERED = 300_000
# Words are runs of ASCII letters, digits and all characters beyond ASCII; the rest turns into spaces.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class _Buckets(dict):
    """Bucket of each feature, worked out when first asked for."""

    def __init__(self, n: int) -> None:
        self._n = n

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = bucket = crc32(feature) % self._n
        return bucket


def features(text: bytes | None, longest_run: int = LONGEST_RUN) -> tuple[list[bytes], int]:
    """All runs of up to so many words, joined by a space, and the number of words."""
    words = (text or b"").translate(_FOLD).split()
    runs = list(words)
    for k in range(2, longest_run + 1):
        runs += [b" ".join(words[i : i + k]) for i in range(len(words) - k + 1)]
    return runs, len(words)


def _places(runs: list[bytes], buckets: _Buckets) -> np.ndarray:
    return np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs))


def bucket_counts(df: DataFrame, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task adds up its own first."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, known = np.zeros(buckets, np.int64), _Buckets(buckets)
        for batch in batches:
            for text in batch.column("text"):
                counts += np.bincount(_places(features(text.as_py(), longest_run)[0], known), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    partial = map_batches(df.select(F.col("text").cast("binary").alias("text")), step, "bucket long, n long")
    for bucket, n in partial.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, one feature added to each."""
    source, wanted, n = int(corpus.sum()), int(target.sum()), len(corpus)
    pairs = zip(target.tolist(), corpus.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * (source + n) / ((s + 1) * (wanted + n)))) for t, s in pairs], np.int64)


def _weighed(df: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down; 0 without features)."""
    shared = df.sparkSession.sparkContext.broadcast(gains)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        known = _Buckets(len(gains))
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for i, text in enumerate(batch.column("text")):
                runs, n_words = features(text.as_py(), longest_run)
                rows[i] = n_words, len(runs), gains[_places(runs, known)].sum() // max(len(runs), 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", "n_words", "n_features", "weight"])

    id_type = df.schema["doc_id"].dataType.simpleString()
    narrow = df.select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_batches(narrow, step, f"doc_id {id_type}, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Thousandths of standard Gumbel noise that hangs on the id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0))).cast("long")


def _cutoff(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The largest value that ``wanted`` or more rows reach, and the number of rows above it.

    ``column`` holds whole numbers. A job counts the rows above several points; the next one looks between
    the two points around the cutoff.
    """
    least, most = rows.agg(F.min(column), F.max(column)).first()
    # More than the wanted rows reach ``least``, fewer are above ``most``.
    low, high, above = least - 1, most, 0
    while high - low > 1:
        points = sorted({low + (high - low) * k // (POINTS + 1) for k in range(1, POINTS + 1)} - {low, high})
        counts = rows.agg(*[F.count_if(F.col(column) > p) for p in points]).first()
        for point, n in zip(points, counts):
            if n >= wanted:
                low = point
            else:
                high, above = point, n
                break
    return high, above


def _drawn(rows: DataFrame, wanted: int) -> Column:
    """Condition for exactly the ``wanted`` first rows by score, id and row number."""
    first, tied, taken = F.lit(False), F.lit(True), 0
    for column in ("score", "low_id", "low_row"):
        if taken == wanted:
            break
        value, above = _cutoff(rows.filter(tied), column, wanted - taken)
        first = first | (tied & (F.col(column) > value))
        tied = tied & (F.col(column) == value)
        taken += above
        if rows.filter(tied).count() == wanted - taken:
            return first | tied
    return first


def resample(
    df: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    longest_run: int = LONGEST_RUN,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, likelier the more they resemble ``target``.

    Both tables have ``text``, ``df`` also ``doc_id`` (a whole number). One row per row of ``df``: ``doc_id``, ``n_words``,
    ``n_features``, ``weight``, ``score`` and ``rank`` (from 1 in order of the score, null if not drawn). Ties go to the smaller id, null ids
    last; repeated rows are drawn each on its own. Null texts have no words. Other columns are left out.
    """
    gains = bucket_gains(bucket_counts(df, buckets, longest_run), bucket_counts(target, buckets, longest_run))
    # Negated, so that for all three columns the larger value comes first.
    scored = written(
        _weighed(df, gains, longest_run).select(
            "*",
            (F.col("weight") + _noise(seed)).alias("score"),
            F.coalesce(-F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("low_id"),
            (-F.monotonically_increasing_id()).alias("low_row"),
        ),
        "scored-documents",
    )
    eligible = scored.filter(F.col("n_words") >= least_words)
    wanted = percent * eligible.count() // 100
    drawn = (F.col("n_words") >= least_words) & (_drawn(eligible, wanted) if wanted else F.lit(False))
    order = [F.col(c).desc() for c in ("score", "low_id", "low_row")]
    # A row's number within its range stands in the low 33 bits, the number of the range above them.
    ranged = written(
        scored.filter(drawn).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "drawn-documents",
    )
    ranged = ranged.withColumn("range", F.shiftright("place", 33))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return (
        ranged.join(starts, "range")
        .select(*columns, rank.alias("rank"))
        .union(scored.filter(~drawn).select(*columns, F.lit(None).cast("long")))
    )


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, among scores for all."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resample(documents(spark, data_dir), benchmark).select("doc_id", "n_features", "weight", "score", "rank")
