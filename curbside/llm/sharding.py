"""Uniform shuffle of a table into shards of exact size.

The table is cut into blocks. How many rows each block sends to each shard is drawn first, as a
perfect shuffle would spread them: a matrix of hypergeometric counts whose row sums are the block
sizes and whose column sums are the shard sizes. Rows are then permuted inside their block, dealt out
by the matrix, and permuted again inside their shard. Every order of the table is equally likely,
shard sizes are exact, and no task sorts more than a few blocks or slices of a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.work import documents, written

SHARDS = 24
SLICE_ROWS = 1_000_000


def _draw(want: Column, marked: Column, pool: Column, key: Column) -> Column:
    """How many of the ``marked`` rows are among ``want`` rows taken from ``pool`` rows.

    Walks over the possible counts. Each gets its log-probability plus Gumbel noise, and the largest
    sum is an exact draw. Counts more than ten standard deviations off (chance below 1e-20) are
    not visited.
    """
    share = marked / F.greatest(pool, F.lit(1))
    spread = 10 + 10 * F.sqrt(want * share * (1 - share))
    low = F.greatest(F.lit(0), want - (pool - marked), F.floor(want * share - spread))
    high = F.least(marked, want, F.ceil(want * share + spread))

    def visit(state: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, k), 11) + 0.5) / 2.0**53
        ratio = (marked - k).cast("double") * (want - k) / ((k + 1.0) * (pool - marked - want + k + 1))
        return F.struct(
            (state.log_p + F.log(F.when(ratio > 0, ratio))).alias("log_p"),
            F.greatest(
                state.best,
                F.struct((state.log_p - F.log(-F.log(uniform))).alias("score"), k.alias("count")),
            ).alias("best"),
        )

    start = F.struct(
        F.lit(0.0).alias("log_p"),
        F.struct(F.lit(float("-inf")).alias("score"), F.lit(0).cast("long").alias("count")).alias("best"),
    )
    return F.aggregate(F.sequence(low, high), start, visit, lambda state: state.best["count"])


def _deal(want: Column, room: Column, key: Column) -> Column:
    """Spread ``want`` rows over shards with ``room`` left: one draw per shard."""

    def deal(state: Column, marked: Column) -> Column:
        drawn = _draw(state.want, marked, state.pool, F.xxhash64(key, F.size(state.dealt)))
        bound = F.transform(
            F.array(drawn),
            lambda x: F.struct(
                F.concat(state.dealt, F.array(x)).alias("dealt"),
                (state.want - x).alias("want"),
                (state.pool - marked).alias("pool"),
            ),
        )
        return F.element_at(bound, 1)

    start = F.struct(
        F.array().cast("array<bigint>").alias("dealt"),
        want.alias("want"),
        F.aggregate(room, F.lit(0).cast("long"), lambda a, x: a + x).alias("pool"),
    )
    return F.aggregate(room, start, deal, lambda state: state.dealt)


def communication_matrix(blocks: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Draw how many rows each block sends to each shard.

    ``blocks`` holds ``block`` and its number of rows ``n``. Returns ``block`` and ``sends``, an array
    with one count per shard. Blocks are halved again and again; each halving deals the rows of one
    half over the shards and leaves the rest to the other, so halves are drawn independently.
    Work grows with blocks x shards, never with rows.
    """
    n_blocks = blocks.count()
    total = F.aggregate("blocks", F.lit(0).cast("long"), lambda a, b: a + b.n)
    node = (
        blocks.agg(F.sort_array(F.collect_list(F.struct("block", F.col("n").cast("long").alias("n")))).alias("blocks"))
        .filter(F.size("blocks") > 0)
        .withColumn("total", total)
        .select(
            "blocks",
            F.transform(
                F.sequence(F.lit(0), F.lit(n_shards - 1)),
                lambda s: F.floor(F.col("total") / n_shards) + F.when(s < F.col("total") % n_shards, 1).otherwise(0),
            ).alias("room"),
        )
    )
    for level in range(max(0, n_blocks - 1).bit_length()):
        half = F.ceil(F.size("blocks") / 2).cast("int")
        node = (
            node.select("blocks", "room", F.slice("blocks", F.lit(1), half).alias("left"))
            .withColumn("right", F.slice("blocks", F.size("left") + 1, F.size("blocks")))
            .withColumn("want", F.aggregate("left", F.lit(0).cast("long"), lambda a, b: a + b.n))
            .withColumn("dealt", _deal(F.col("want"), F.col("room"), F.xxhash64(F.lit(seed), F.lit(level), F.col("blocks")[0].block)))
            .select(
                F.explode(
                    F.array(
                        F.struct(F.col("left").alias("blocks"), F.col("dealt").alias("room")),
                        F.struct(
                            F.col("right").alias("blocks"),
                            F.zip_with("room", "dealt", lambda a, b: a - b).alias("room"),
                        ),
                    )
                ).alias("node")
            )
            .select("node.*")
            .filter(F.size("blocks") > 0)
        )
    return node.select(F.col("blocks")[0].block.alias("block"), F.col("room").alias("sends"))


def _draws(seed: int) -> list[Column]:
    """Two random numbers per row, ``first`` and ``second``, independent of each other.

    Spark adds the partition's number to the seed, so the two seeds lie further apart than there are partitions.
    """
    return [F.rand(seed).alias("first"), F.rand(seed + (1 << 40)).alias("second")]


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Return every row of ``df`` with its ``shard`` (int) and ``slot`` in it (long, gapless from 0).

    Shard sizes differ by one row at most. Rows are never compared, so nulls, ties and repeated rows
    need no rule; an empty table gives an empty result. Input columns named ``shard`` or ``slot`` are
    replaced. Within a shard, rows fall into random slices of about ``slice_rows`` that are sorted
    separately, so a large shard is never one task.
    """
    rows = written(
        df.select(
            F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in ("shard", "slot")]).alias("row"),
            F.spark_partition_id().alias("block"),
            *_draws(seed),
        ),
        "shards",
    )
    blocks = rows.groupBy("block").agg(F.count("*").alias("n"))
    matrix = written(communication_matrix(blocks, n_shards, seed), "shard-matrix")
    ends = F.transform(
        F.sequence(F.lit(1), F.lit(n_shards)),
        lambda s: F.aggregate(F.slice("sends", F.lit(1), s), F.lit(0).cast("long"), lambda a, x: a + x),
    )
    place = F.row_number().over(Window.partitionBy("block").orderBy("first", "second"))
    n_slices = max(1, -(-rows.count() // (n_shards * slice_rows)))
    dealt = (
        rows.withColumn("place", place)
        .join(matrix.select("block", ends.alias("ends")), "block")
        .select(
            "row",
            "second",
            F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"),
            F.floor(F.col("second") * n_slices).cast("int").alias("slice"),
        )
    )
    rank = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("second"))
    if n_slices == 1:
        placed = dealt.withColumn("slot", rank.cast("long") - 1)
    else:
        dealt = written(dealt, "shard-slices")
        before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
        starts = (
            dealt.groupBy("shard", "slice")
            .agg(F.count("*").alias("n"))
            .select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
        )
        placed = dealt.withColumn("rank", rank).join(starts, ["shard", "slice"]).withColumn("slot", F.col("start") + F.col("rank") - 1)
    return placed.select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 24 shards with row counts at most one apart.

    One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8 for the id),
    ``text_crc32``, ``law`` ("rows": equal row counts), ``shard``, ``slot`` and ``grown_shard`` (null,
    since shards of equal count all change when one is added). A null text counts as no bytes.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    narrow = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(narrow, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
