"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by the reference vectors (pivots) nearest to it, in order. Vectors that are
nearly parallel see almost the same pivots, so candidates are found through inverted lists, one per
class and pivot, as pairs that share enough pivots. Every candidate pair is then verified by its
cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.components import join_groups
from curbside.llm.work import map_batches, written
from curbside.operators.components import connected_components

LEAST_COSINE = 0.98
# Pivots that describe a vector, and how many of them a candidate pair shares.
NEAREST = 8
SHARED = 4
# The index has up to this many pivots: the square root of the number of vectors within these bounds.
PIVOT_BOUNDS = (32, 4_096)
# Pivots lie at least so many times the angle of the weakest link apart. They are chosen from a sample this many
# times their number, so that a large group of near copies leaves enough others.
PIVOT_GAP = 3
SAMPLE = 4
# Vectors of a list that are compared at a time.
BLOCK = 1_024
# Pairs of blocks per task.
PAIRS = 64


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of unit length, cut or filled with zeros to ``width``."""
    out = np.zeros((len(column), width))
    for row, vector in zip(out, column):
        values = vector.values.to_numpy()[:width]
        row[: len(values)] = values
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def _apart(sample: np.ndarray, n: int, least_cosine: float) -> np.ndarray:
    """Up to ``n`` pivots from a sample of unit vectors in random order, no two of them near each other.

    Among pivots of one group of near copies, the small differences between the copies would decide
    which are nearest, and linked vectors would share too few.
    """
    limit = math.cos(min(PIVOT_GAP * math.acos(min(least_cosine, 1.0)), math.pi))
    pivots, found = np.empty((min(n, len(sample)), sample.shape[1])), 0
    for vector in sample:
        if found == len(pivots):
            break
        if not (pivots[:found] @ vector >= limit).any():
            pivots[found] = vector
            found += 1
    return pivots[:found]


def _describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``nearest``, the numbers of the nearest pivots in order."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = shared.value
            near = np.argsort(-_matrix(batch.column("vector"), table.shape[1]) @ table.T, axis=1, kind="stable")[:, :NEAREST]
            nearest = pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, nearest], [*batch.schema.names, "nearest"])

    return map_batches(vectors, step, "row long, class string, vector array<double>, copies long, nearest array<int>")


def _verify(x: dict, y: dict, pivot: int, same: bool, least_shared: int, least_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Verified links between two blocks of one pivot's list.

    Returns the linked rows, for each a row that stands for its group here, and its number of links. A
    pair that meets in several lists counts only in that of the first pivot it shares.
    """
    shared = x["member"] @ y["member"].T
    earlier = x["member"][:, :pivot] @ y["member"][:, :pivot].T
    found = (shared >= least_shared) & (earlier == 0) & (x["unit"] @ y["unit"].T >= least_cosine)
    if same:
        found = np.triu(found, 1)
    a, b = np.nonzero(found)
    rows = x["row"] if same else np.concatenate([x["row"], y["row"]])
    b = b if same else b + len(x["row"])
    parent = np.arange(len(rows))
    join_groups(parent, a, b)
    # A vector that stands for several equal ones counts as so many links.
    links = [found @ y["copies"], x["copies"] @ found]
    links = sum(links) if same else np.concatenate(links)
    return rows[links > 0], rows[parent][links > 0], links[links > 0]


def vector_links(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links among ``row`` (long), ``class`` (string), ``vector`` (array of double, not zero, all finite), each of which stands for
    so many ``copies`` (long).

    Returns ``row``, ``other`` (a row of the same group; together they connect every group) and ``links``,
    to be summed per row. Only vectors of one class meet. Long inverted lists are split in blocks, and the
    pairs of blocks are spread over all tasks.
    """
    n = vectors.count()
    n_pivots = min(max(math.isqrt(n), PIVOT_BOUNDS[0]), PIVOT_BOUNDS[1])
    sample = vectors.orderBy(F.xxhash64("row"), "row").limit(SAMPLE * n_pivots).select("vector").toArrow()["vector"].combine_chunks()
    pivots = _apart(_matrix(sample, max([len(v) for v in sample], default=1)), n_pivots, least_cosine)
    n_pivots = len(pivots)
    n_nearest, least_shared = min(NEAREST, n_pivots), min(SHARED, n_pivots)
    described = written(_describe(vectors, pivots), "described-vectors")
    # A pair that shares enough pivots meets in the first n_nearest - least_shared + 1 lists of both.
    lists = F.slice(F.array_sort("nearest"), 1, n_nearest - least_shared + 1)
    listed = described.select("row", "class", "nearest", "vector", "copies", F.explode(lists).alias("pivot"))
    sizes = described.select("class", F.explode(lists).alias("pivot")).groupBy("class", "pivot").agg(F.ceil(F.count("*") / BLOCK).alias("n"))
    member = F.struct("row", "nearest", "vector", "copies")
    blocks = written(
        listed.join(sizes, ["class", "pivot"])
        .groupBy("class", "pivot", F.pmod(F.xxhash64("row"), "n").alias("block"))
        .agg(F.collect_list(member).alias("members")),
        "pivot-lists",
    )
    left = blocks.select("class", "pivot", F.col("block").alias("x"), F.col("members").alias("left"))
    pairs = left.join(blocks, ["class", "pivot"]).filter("x <= block").select("pivot", (F.col("x") == F.col("block")).alias("same"), "left", "members")

    n_pairs = sizes.agg(F.sum(F.col("n") * (F.col("n") + 1) / 2)).first()[0] or 0
    pairs = pairs.repartition(max(1, -(-int(n_pairs) // PAIRS)))

    def unpack(members: pa.StructScalar, width: int) -> dict:
        values = members.values
        nearest = np.stack(values.field("nearest").to_numpy(zero_copy_only=False))
        member = np.zeros((len(values), n_pivots), np.float32)
        np.put_along_axis(member, nearest, 1, axis=1)
        return {"row": values.field("row").to_numpy(), "copies": values.field("copies").to_numpy(), "member": member, "unit": _matrix(values.field("vector"), width)}

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pivot, same, x, y in zip(*batch.columns):
                width = len(x.values.field("vector")[0])
                row, other, links = _verify(unpack(x, width), unpack(y, width), pivot.as_py(), same.as_py(), least_shared, least_cosine)
                yield pa.RecordBatch.from_pydict({"row": row, "other": other, "links": links})

    return map_batches(pairs, step, "row long, other long, links long")


def near_vectors(df: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links and groups of near-parallel vectors with equal labels.

    ``df`` has ``vec_id``, ``embedding`` and ``label``. One row per input row: ``vec_id``, ``n_links`` (other rows
    whose cosine with it is ``least_cosine`` or more), ``component_id`` (smallest ``vec_id`` reachable over
    links, itself included) and ``kept`` (``vec_id`` is that id). Rows with a null label, or whose vector is
    null, empty, zero or holds a null or non-finite value, link with nothing. Repeated rows are vectors of
    their own and link with each other. Vectors of different length never link.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = written(
        df.select(
            F.monotonically_increasing_id().alias("row"),
            "vec_id",
            F.when(
                F.col("label").isNotNull() & finite & F.exists(values, lambda v: v != 0),
                F.concat_ws("/", F.col("label").cast("string"), F.size("embedding").cast("string")),
            ).alias("class"),
            values.alias("vector"),
        ),
        "vectors",
    )
    # Equal vectors are joined to one before the index, so that many copies cost no comparisons. Two
    # independent hashes tell them apart.
    same = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), F.reverse("vector")).alias("b"))
    usable = rows.filter("class is not null").withColumn("same", same)
    first = F.min(F.struct("row", "vector")).alias("first")
    distinct = usable.groupBy("class", "same").agg(first, F.count("*").alias("copies"))
    distinct = written(distinct.select("class", "same", "first.*", "copies"), "distinct-vectors")
    links = written(vector_links(distinct.select("row", "class", "vector", "copies"), least_cosine), "vector-links")
    groups = connected_components(links.select(F.col("row").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    grouped = distinct.join(counts, "row", "left").join(groups.withColumnRenamed("node", "row"), "row", "left")
    grouped = grouped.select(
        "class", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "row").alias("group")
    )
    members = usable.select("vec_id", "class", "same").join(grouped, ["class", "same"]).select("vec_id", "n_links", "group")
    alone = rows.filter("class is null").select("vec_id", F.lit(0).cast("long"), "row")
    found = written(members.union(alone), "vector-groups")
    smallest = found.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    return found.join(smallest, "group").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of the embedding table, by label."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
