"""SimHash near-duplicates by exact comparison in tiles.

Every distinct fingerprint is compared with every other that could be near enough. Fingerprints
are gathered in blocks of equal population count (number of one bits), since two fingerprints differ in at
least as many bits as their counts do; blocks too far apart never meet. Inside a pair of blocks, the same
holds for the counts of each 16-bit part: numpy compares, tile by tile, only fingerprints whose part counts
are near enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.components import join_groups
from curbside.llm.work import documents, keyed_rows, map_batches, row_key, written
from curbside.operators.components import connected_components

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
# Fingerprints per block, and per side of a square tile within a pair of blocks.
BLOCK = 32_768
TILE = 256


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the whole text: each bit is set if more than half of the shingle hashes set it.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text with too
    few words for a shingle is one shingle; without words the fingerprint is zero.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(words_per_shingle)]) if len(words) > words_per_shingle else [words]
    # Chained built-ins spend less time per shingle than a Python loop that cuts each from the text.
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8")
    n = len(hashes)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints)], ["key", "print"])


def _by_part_counts(prints: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct counts of one bits in the four 16-bit parts, and the places of the fingerprints with each."""
    counts = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int8)
    order = np.lexsort(counts.T)
    counts = counts[order]
    starts = np.flatnonzero((counts[1:] != counts[:-1]).any(1)) + 1
    return counts[np.append(0, starts)], np.split(order, starts)


def tiles(left: np.ndarray, right: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``left`` and ``right`` to compare each with each: all pairs whose part counts allow them to be near.

    The left side of a tile has equal part counts; if it is short, the right side is longer.
    """
    right_counts, right_places = _by_part_counts(right)
    for counts, rows in zip(*_by_part_counts(left)):
        near = np.flatnonzero(np.abs(right_counts - counts).sum(1) <= most_bits)
        if not len(near):
            continue
        columns = np.concatenate([right_places[k] for k in near])
        for i in range(0, len(rows), TILE):
            some = rows[i : i + TILE]
            width = TILE * TILE // len(some)
            for j in range(0, len(columns), width):
                yield some, columns[j : j + width]


def near_links(left: np.ndarray, right: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of two blocks that are connected by near pairs.

    Of a group of near fingerprints, one link each is returned, not all its pairs.
    """
    parent = np.arange(len(left) + len(right))
    for rows, columns in tiles(left, right, most_bits):
        near = np.bitwise_count(left[rows, None] ^ right[columns]) <= most_bits
        # Searching the flat array is several times faster than np.nonzero on two dimensions.
        i, j = np.divmod(np.flatnonzero(near), len(columns))
        join_groups(parent, rows[i], columns[j] + len(left))
    both = np.concatenate([left, right])
    linked = both != both[parent]
    return both[linked], both[parent][linked]


def linked_prints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of ``print`` within ``most_bits`` of each other.

    Only links within a connected group are returned, enough to connect all of it.
    """
    prints = prints.select("print").distinct().withColumn("ones", F.bit_count("print"))
    sizes = {r["ones"]: -(-r["count"] // BLOCK) for r in prints.groupBy("ones").count().collect()}
    n_blocks = F.lit(1)
    for ones, n in sizes.items():
        n_blocks = F.when(F.col("ones") == ones, n).otherwise(n_blocks)
    blocks = written(
        prints.groupBy("ones", F.pmod(F.xxhash64("print"), n_blocks).alias("block")).agg(F.collect_list("print").alias("prints")),
        "print-blocks",
    )
    left = blocks.select(
        F.col("block").alias("x"),
        F.col("prints").alias("left"),
        F.explode(F.sequence(F.lit(0), F.lit(most_bits))).alias("apart"),
        (F.col("ones") + F.col("apart")).alias("ones"),
    )
    pairs = left.join(blocks, "ones").filter((F.col("apart") > 0) | (F.col("x") <= F.col("block")))
    n_pairs = sum(n * sizes.get(ones + apart, 0) for ones, n in sizes.items() for apart in range(most_bits + 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("left"), batch.column("prints")):
                a, b = near_links(*[v.values.to_numpy().view(np.uint64) for v in (x, y)], most_bits)
                yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    spread = pairs.select("left", "prints").repartition(max(1, -(-n_pairs // 2)))
    return map_batches(spread, compare, "a long, b long")


def near_duplicate_groups(df: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint and group of every row of ``df`` (columns ``doc_id`` and ``text``).

    Returns ``key`` (see ``row_key``), ``print`` (the fingerprint as a signed long), ``group`` (one fingerprint
    of the group) and ``component_id``, the smallest ``doc_id`` of the group; it is null if no row of the
    group has an id. Texts that are null or hold no word share the fingerprint zero.
    """
    prints = written(map_batches(df.select(row_key().alias("key"), "text"), _fingerprints, _key_schema(df) + ", print long"), "prints")
    groups = connected_components(linked_prints(prints, most_bits))
    ids = prints.groupBy("print").agg(F.min("key.id").alias("id"))
    grouped = written(
        ids.join(groups, ids.print == groups.node, "left").select("print", "id", F.coalesce("component", "print").alias("group")),
        "print-groups",
    )
    smallest = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    return prints.join(grouped.select("print", "group").join(smallest, "group"), "print")


def _key_schema(df: DataFrame) -> str:
    return f"key {df.select(row_key().alias('key')).schema['key'].dataType.simpleString()}"


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document.

    One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` reachable over fingerprints that differ in at most four bits.
    """
    return near_duplicate_groups(documents(spark, data_dir)).select(
        F.col("key.id").alias("doc_id"), _hex("print").alias("fingerprint"), "component_id"
    )


def _hex(column: str) -> Column:
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest id of each group stays.

    Rows without an id stay only if their whole group has none; of repeated rows, one stays.
    """
    groups = near_duplicate_groups(docs)
    chosen = groups.groupBy("group").agg(F.min(F.struct(F.col("key.id").isNull(), "key")).alias("best")).select("best.key")
    return keyed_rows(docs).join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
