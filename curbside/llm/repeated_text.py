"""Removal of long passages that occur more than once, byte-exact, with suffix arrays.

A byte goes if some window of so many bytes that covers it also starts anywhere else. Sorting all
suffixes of a corpus in one place is impossible, so equal windows are brought together first:

1. The gram with the least hash inside a window is its anchor. Equal windows have equal
   anchors, and neighbouring windows mostly share theirs, so a text becomes a few *pieces* (runs of
   windows with one anchor), each known by a hash. Most anchors occur once in a corpus, and their pieces
   are done with.
2. Pieces that occur twice are repeated as a whole. Pieces whose anchor also has other
   surroundings may be repeated in part; one copy of each is cut into *cells* of up to 32 windows. All
   windows of a cell share its core, so a cell is stored as the core's hash and the few bytes around it.
3. Cells with equal cores go to one shard. There an induced-sorting suffix array over all its cells
   finds the windows that recur, by their common prefixes. Cores with too many different
   surroundings for one shard are spread out and counted window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.suffix_array import repeated_starts
from curbside.llm.work import documents, map_batches, row_key, written
from curbside.session import scratch_table

LENGTH = 400
# Passages of over 50 words, however short the words, for texts that people are to read.
PASSAGE_LENGTH = 150
PASSAGE_WORDS = 51
# Windows per cell.
CELL = 32
# Cells with one core that still share a shard, and symbols of a shard's suffix array.
CELLS_PER_CORE = 2_000
SHARD_SYMBOLS = 200_000
# Window starts of a text that are handled at a time.
SEGMENT = 1 << 22
LARGEST_GRAM = 64
_ODD = np.random.default_rng(7).integers(0, 1 << 63, LARGEST_GRAM // 8 + 1, dtype=np.uint64) * 2 + 1


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text's windows of ``length`` bytes into runs with the same anchor.

    Grams are about a quarter of a window long, which leaves most windows with the anchor of their neighbours.

    Returns each run's first window, its number of windows, the anchor's place and its hash. The
    leftmost gram wins a tie.
    """
    runs, gram = [], min(length // 32 * 8, LARGEST_GRAM)
    for begin in range(0, len(data) - length + 1, SEGMENT):
        part = data[begin : begin + SEGMENT + length - 1]
        n, width = len(part) - gram + 1, length - gram + 1
        words = np.ndarray((len(part) - 7,), "<u8", part, 0, (1,))
        value = words[:n] * _ODD[0]
        for k in range(1, gram // 8):
            value += words[8 * k : 8 * k + n] * _ODD[k]
        value = (value ^ (value >> np.uint64(29))) * _ODD[-1]
        value = (value & ~np.uint64(0xFFFFFF)) | np.arange(n, dtype=np.uint64)
        # Least value of each window: the least up to the end of one block and from the start of the next.
        blocks = np.full(-(-n // width) * width, ~np.uint64(0))
        blocks[:n] = value
        blocks = blocks.reshape(-1, width)
        to_end = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        from_start = np.minimum.accumulate(blocks, 1).ravel()
        windows = n - width + 1
        least = np.minimum(to_end[:windows], from_start[width - 1 : width - 1 + windows])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        chosen = least[first]
        place = (chosen & np.uint64(0xFFFFFF)).astype(np.int64)
        runs.append((first + begin, np.diff(first, append=windows), place + begin, (chosen >> np.uint64(24)).astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*runs)) if runs else (np.zeros(0, np.int64),) * 4


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        of_row, columns, digests = [], [], []
        for row, text in enumerate(batch.column("text")):
            data = (text.as_py() or "").encode("utf-8")
            start, windows, place, anchor = anchors(data, length)
            if len(start):
                of_row.append(np.full(len(start), row))
                columns.append((start, windows, place, anchor))
                ends = (start + windows + length - 1).tolist()
                digests.extend(xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(start.tolist(), ends))
        if columns:
            start, windows, place, anchor = (np.concatenate(c) for c in zip(*columns))
            keys = batch.column("key").take(pa.array(np.concatenate(of_row)))
            digest = np.array(digests, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [keys, *map(pa.array, (start, windows.astype(np.int32), place, anchor, digest))],
                ["key", "start", "windows", "place", "anchor", "digest"],
            )


def _cells(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut pieces into cells on a grid that is fixed to the anchor, so that equal windows share a core."""
    for batch in batches:
        rows = []
        for row, (text, pieces) in enumerate(zip(batch.column("text"), batch.column("pieces"))):
            data = text.as_py().encode("utf-8")
            for p in pieces.as_py():
                at, stop = p["start"], p["start"] + p["windows"]
                while at < stop:
                    grid = p["place"] + (at - p["place"]) // CELL * CELL
                    end = min(grid + CELL, stop)
                    core = xxhash.xxh64_intdigest(data[grid + CELL - 1 : grid + length]) - (1 << 63)
                    left, right = data[at : grid + CELL - 1], data[grid + length : end + length - 1]
                    rows.append((row, p["anchor"], core, grid - p["place"], left, right, at, end - at, p["copies"]))
                    at = end
        if rows:
            row, anchor, core, offset, left, right, start, windows, copies = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(row)),
                    *(pa.array(c, pa.int64()) for c in (anchor, core)),
                    pa.array(offset, pa.int32()),
                    *(pa.array(c, pa.binary()) for c in (left, right)),
                    pa.array(start, pa.int64()),
                    pa.array(windows, pa.int32()),
                    pa.array(copies, pa.int32()),
                ],
                ["key", "anchor", "core", "grid", "left", "right", "start", "windows", "copies"],
            )


def _repeated_windows(cells: list[tuple]) -> list[np.ndarray]:
    """For each cell of a shard (core, left, right, windows, copies), which of its windows recur."""
    places: dict[tuple, list[int]] = {}
    for i, (core, left, right, _, _) in enumerate(cells):
        places.setdefault((core, left, right), []).append(i)
    names: dict[tuple, int] = {}
    symbols, begins = [], []
    for core, left, right in places:
        begins.append(len(symbols))
        symbols += [b + 2 for b in left]
        symbols.append(258 + names.setdefault(core, len(names)))
        symbols += [b + 2 for b in right]
        symbols.append(1)
    # A window is CELL symbols: its core and the bytes around it.
    found = repeated_starts(np.array([*symbols, 0]), CELL)
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(cells)
    for begin, same in zip(begins, places.values()):
        whole = len(same) > 1 or cells[same[0]][4] > 1
        for i in same:
            windows = cells[i][3]
            out[i] = np.full(windows, True) if whole else found[begin : begin + windows]
    return out


def _spans(repeated: np.ndarray, start: int, length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by runs of repeated windows."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]])))
    return [(start + a, start + b + length - 1) for a, b in edges.reshape(-1, 2).tolist()]


def _sort_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in rows sorted by core; a shard ends between two cores."""

    def solved(rows: list[dict]) -> pa.RecordBatch:
        cells = [((r["anchor"], r["core"], r["grid"]), r["left"], r["right"], r["windows"], r["copies"]) for r in rows]
        spans = [(r["key"], *span) for r, hits in zip(rows, _repeated_windows(cells)) for span in _spans(hits, r["start"], length)]
        keys, begin, end = zip(*spans) if spans else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(begin, pa.int64()), pa.array(end, pa.int64())], ["key", "begin", "end"])

    rows: list[dict] = []
    for batch in batches:
        key_type = batch.schema.field("key").type
        for row in batch.to_pylist():
            if len(rows) * 2 * CELL >= SHARD_SYMBOLS and row["core"] != rows[-1]["core"]:
                yield solved(rows)
                rows = []
            rows.append(row)
    if rows:
        yield solved(rows)


def repeated_spans(keyed: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (``key``, ``begin``, ``end``) that repeated windows cover; ranges may overlap.

    ``keyed`` holds ``key`` (see ``row_key``) and ``text``. Rows with equal keys are copies of each other. Windows are ``length`` bytes
    long, 64 at least.
    """
    key = f"key {keyed.schema['key'].dataType.simpleString()}"
    cut = map_batches(
        keyed, lambda batches: _pieces(batches, length), f"{key}, start long, windows int, place long, anchor long, digest long"
    )
    with scratch_table(cut, "text-pieces") as pieces:
        anchors = pieces.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("varied"))
        # Written, so that the join can spread an anchor that many texts share.
        anchors = written(anchors.filter("n > 1").drop("n"), "shared-anchors")
        pieces = written(pieces.join(anchors, "anchor"), "shared-pieces")
    distinct = written(
        pieces.groupBy("anchor", "digest", "varied").agg(
            F.least(F.count("*"), F.lit(2)).cast("int").alias("copies"), F.min(F.struct("key", "start", "windows", "place")).alias("piece")
        ),
        "distinct-pieces",
    )
    whole = pieces.join(distinct.filter("copies > 1").select("anchor", "digest"), ["anchor", "digest"]).select(
        "key", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + length - 1).alias("end")
    )
    to_cut = distinct.filter("varied").groupBy("piece.key").agg(
        F.collect_list(F.struct("piece.start", "piece.windows", "piece.place", "anchor", "copies")).alias("pieces")
    )
    cells = written(
        map_batches(
            keyed.join(to_cut, "key"),
            lambda batches: _cells(batches, length),
            f"{key}, anchor long, core long, grid int, left binary, right binary, start long, windows int, copies int",
        ),
        "text-cells",
    )
    core = ["anchor", "core", "grid"]
    sizes = cells.groupBy(core).agg(F.count("*").alias("cells"), F.sum("copies").alias("total")).filter("total > 1")
    shared = cells.join(sizes, core)
    shards = shared.filter(F.col("cells") <= CELLS_PER_CORE).drop("cells", "total")
    sorted_out = map_batches(
        shards.repartition("core").sortWithinPartitions("core"),
        lambda batches: _sort_shards(batches, length),
        f"{key}, begin long, end long",
    )
    return whole.union(sorted_out).union(_count_windows(shared.filter(F.col("cells") > CELLS_PER_CORE), length))


def _count_windows(cells: DataFrame, length: int) -> DataFrame:
    """Repeated windows of cells whose core is too frequent for a shard, by counting each window."""
    skipped = CELL - 1 - F.length("left")
    windows = cells.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))).select(
        "key",
        "copies",
        (F.col("start") + F.col("i")).alias("begin"),
        "anchor",
        "core",
        "grid",
        F.xxhash64(
            F.substring("left", F.col("i") + 1, F.lit(CELL)), F.lit("core"), F.substring("right", F.lit(1), F.greatest(skipped, F.lit(0)) + F.col("i"))
        ).alias("window"),
    )
    same = ["anchor", "core", "grid", "window"]
    repeated = windows.groupBy(same).agg(F.sum("copies").alias("n")).filter("n > 1").drop("n")
    return windows.join(repeated, same).select("key", "begin", (F.col("begin") + length).alias("end"))


def _cut(data: bytes, spans: list[dict] | None, least_words: int) -> tuple[bytes, int, int]:
    """The text without the spans, the number of bytes removed and of gaps. Runs with too few words stay."""
    runs: list[list[int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
        if runs and begin <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([begin, end])
    gone = [(a, b) for a, b in runs if not least_words or len(data[a:b].split()) >= least_words]
    starts, ends = [0, *(b for _, b in gone)], [*(a for a, _ in gone), len(data)]
    rest = b"".join(data[a:b] for a, b in zip(starts, ends))
    return rest, len(data) - len(rest), len(gone)


def without_repeats(df: DataFrame, length: int = LENGTH, least_words: int = 0) -> DataFrame:
    """Every row of ``df`` with repeated passages cut out of ``text``.

    A byte is cut if a string of ``length`` bytes that covers it also starts anywhere else, in the same text or
    another; texts are judged as given, not by what is left. With ``least_words``, runs of such bytes with fewer
    words stay. Returns ``row`` (all columns of the input but the text), ``kept`` (the remaining bytes as binary), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs of removed bytes). A null text counts as empty; repeated rows are cut like any copies.
    """
    keyed = df.select(row_key().alias("key"), "text")
    spans = repeated_spans(keyed, length).groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != "text"])
    rows = df.select(row.alias("row"), "text", row_key().alias("key")).join(spans, "key", "left").drop("key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("text"), batch.column("spans"))
            results = [_cut((t.as_py() or "").encode("utf-8"), s.as_py(), least_words) for t, s in texts]
            sizes = [len(kept) + removed for kept, removed, _ in results]
            added = [pa.array([r[0] for r in results], pa.binary()), pa.array(sizes, pa.int64())]
            added += [pa.array([r[k] for r in results], pa.int64()) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *added], ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    return map_batches(rows, cut, f"row {rows.schema['row'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere.

    One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` of the remaining bytes and ``text``, those bytes
    as text.
    """
    return without_repeats(documents(spark, data_dir).select("doc_id", "text")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), _text().alias("text")
    )


def _text() -> Column:
    """The bytes in ``kept`` as text; a character that a cut runs through becomes U+FFFD."""
    return F.make_valid_utf8(F.col("kept").cast("string"))


def cut_repeats(docs: DataFrame, length: int = PASSAGE_LENGTH, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Documents without the passages that occur elsewhere, ``n_chars`` brought up to date and columns unchanged.

    Every row stays, with an empty text if all of it was repeated.
    """
    changed = {"text": _text(), "n_chars": F.length(_text()).cast("long")}
    return without_repeats(docs, length, least_words).select(
        *[changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns]
    )
