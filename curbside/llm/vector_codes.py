"""Compression of vectors to one byte per part, with codebooks learned by active-entry Lloyd rounds.

Vectors are cut into parts, and every part position has a codebook of representative parts. A round assigns
each part to its nearest entry and then moves every entry to the mean of its parts. Most entries soon stop
moving, so a part whose own entry stayed where it was keeps its stored distance and is compared with the moved
entries only; nothing else can have come nearer. All values are whole numbers, so distances are exact and
ties always go to the lower entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.work import map_batches, written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1_024
# Scaled components are held within this, so that squared distances stay exact.
LARGEST = 1 << 25


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all parts to all entries."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    # Floating-point products are much faster, and exact while all sums stay below 2**53.
    kind = np.float64 if 4 * parts.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    x, y = parts.astype(kind), entries.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)).astype(np.int64)


def assign(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and the squared distance to it.

    ``codes`` and ``errors`` are the last round's and ``moved`` tells which entries have changed since. In the first round
    all entries count as moved.
    """
    codes, errors = codes.copy(), errors.copy()
    lost = moved[codes]
    if lost.any():
        found = _distances(parts[lost], entries)
        codes[lost] = found.argmin(1)
        errors[lost] = found.min(1)
    active = np.flatnonzero(moved)
    if len(active) and not lost.all():
        kept = np.flatnonzero(~lost)
        found = _distances(parts[kept], entries[active])
        code, error = active[found.argmin(1)], found.min(1)
        nearer = (error < errors[kept]) | ((error == errors[kept]) & (code < codes[kept]))
        codes[kept[nearer]], errors[kept[nearer]] = code[nearer], error[nearer]
    return codes, errors


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """Rows of a matrix as a list column."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _assigned(coded: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``coded`` with ``codes`` and ``errors`` brought up to date with the codebooks."""
    shared = coded.sparkSession.sparkContext.broadcast((books, moved))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in coded.schema)
    n_parts, _, width = books.shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for batch in batches:
            vectors = _matrix(batch.column("vector"), n_parts * width)
            codes, errors = _matrix(batch.column("codes"), n_parts), _matrix(batch.column("errors"), n_parts)
            for p in range(n_parts):
                part = vectors[:, p * width : (p + 1) * width]
                codes[:, p], errors[:, p] = assign(part, books[p], moved[p], codes[:, p], errors[:, p])
            others = [batch.column(name) for name in ("vec_id", "label", "vector")]
            yield pa.RecordBatch.from_arrays([*others, _lists(codes, pa.int32()), _lists(errors, pa.int64())], batch.schema.names)

    return map_batches(coded, step, schema)


def _means(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry at the mean of its parts, rounded down. Parts are summed up per task first."""
    n_parts, n_entries, width = books.shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(n_parts * n_entries, np.int64), np.zeros((n_parts * n_entries, width), np.int64)
        for batch in batches:
            vectors, codes = _matrix(batch.column("vector"), n_parts * width), _matrix(batch.column("codes"), n_parts)
            place = (codes + np.arange(n_parts) * n_entries).ravel()
            counts += np.bincount(place, minlength=len(counts))
            np.add.at(sums, place, vectors.reshape(-1, width))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), _lists(sums[used], pa.int64())], ["place", "n", "sums"])

    partial = map_batches(coded.select("vector", "codes"), step, "place long, n long, sums array<long>")
    # One row per entry of the codebooks comes back.
    totals = partial.groupBy("place").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width)])
    flat = books.reshape(-1, width).copy()
    for row in totals.collect():
        flat[row[0]] = np.array(row[2:]) // row[1]
    return flat.reshape(books.shape)


def compress(
    df: DataFrame, n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of ``df`` (``vec_id``, ``embedding``, ``label``), and the codebooks.

    Components are scaled and rounded down to whole numbers, at most ``LARGEST`` in size. The codebooks start as the parts of the vectors with
    the smallest ids. One row per vector: ``vec_id``, ``label``, ``codes`` and ``errors`` (squared distances), one value per
    part. Rows whose vector is null or holds a null or non-finite value are left out; vectors
    shorter than the longest, or not divisible by the number of parts, are filled up with zeros. Equal rows get equal
    codes; a null id comes last. The codebooks have the axes part, entry and position within the part.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = df.filter(F.col("embedding").isNotNull() & finite)
    width = max(1, -(-(usable.agg(F.max(F.size("embedding"))).first()[0] or 0) // n_parts))
    whole = F.transform(value, lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int"))
    filled = F.concat(whole, F.array_repeat(F.lit(0), F.lit(n_parts * width) - F.size("embedding")))
    coded = written(
        usable.select(
            "vec_id",
            "label",
            filled.alias("vector"),
            F.array_repeat(F.lit(0), n_parts).alias("codes"),
            F.array_repeat(F.lit(0).cast("long"), n_parts).alias("errors"),
        ),
        "whole-vectors",
    )
    first = coded.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(n_entries).select("vector").collect()
    books = np.array([r.vector for r in first], np.int64).reshape(-1, n_parts, width).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds):
        coded = written(_assigned(coded, books, moved), "coded-vectors")
        means = _means(coded, books)
        books, moved = means, (means != books).any(2)
    return written(_assigned(coded, books, moved).drop("vector"), "vector-codes"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of the embedding table with their errors, alone and per label.

    One row per usable vector: ``vec_id``, ``code`` (two hex digits per part), ``error``, ``label_error`` (sum over its label) and
    ``codebooks_sha256``, which names the codebooks.
    """
    coded, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    total = F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b)
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    rows = coded.select("vec_id", "label", code.alias("code"), total.alias("error"))
    labels = rows.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
