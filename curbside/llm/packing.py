"""Packing of texts into training sequences under several limits at once.

A sequence holds so many tokens, so many segments (pieces of different texts) and so many tokens that
bear loss. That makes packing a vector problem: a short answer behind a long prompt uses up tokens, many tiny texts
use up segments. Each task keeps a pool of waiting pieces and always places the one whose needs point most
in the direction of what the sequence still has room for, by their dot product. Only when nothing fits as a
whole, the best piece is cut to fill the rest.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.work import documents, map_batches

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
# Id that ends every text.
END = 0
# Pieces that wait in a task at a time.
POOL = 1_024
# Longer texts are encoded in parts of about so many characters. No token runs across the place
# between a visible character and a space.
PART = 1 << 20
_BREAK = re.compile(r"\S(?= )")


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 1_024
    segments: int = 256
    loss_tokens: int = 1_024


def load_encoding(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of ranks, one base64 token and its id per line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of the whole text; strings of special tokens become their ids."""
    text, at, parts = text or "", 0, [np.zeros(0, "<u4")]
    while at < len(text):
        cut = _BREAK.search(text, at + PART) if at + PART < len(text) else None
        end = cut.end() if cut else len(text)
        parts.append(np.array(encoding.encode(text[at:end], allowed_special="all"), "<u4"))
        at = end
    return np.concatenate(parts)


@dataclass
class Piece:
    """A run of ids of one text; the first ``prompt`` of them bear no loss."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    prompt: int
    doc_tokens: int

    def needs(self) -> tuple[int, int, int]:
        """Tokens, segments and loss-bearing tokens."""
        return len(self.ids), 1, max(0, len(self.ids) - self.prompt)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids and the others."""
        rest = Piece(self.doc_id, self.start + length, self.ids[length:], max(0, self.prompt - length), self.doc_tokens)
        return Piece(self.doc_id, self.start, self.ids[:length], min(self.prompt, length), self.doc_tokens), rest


class Packer:
    """Turns a stream of pieces into full sequences, with a bounded pool of waiting ones."""

    def __init__(self, limits: Limits, pool: int = POOL) -> None:
        self._limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self._needs = np.full((pool, 3), np.inf)
        self._waiting: list[Piece | None] = [None] * pool
        self._free = list(range(pool))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a piece in; yields the sequences that get full by it."""
        while len(piece.ids) > self._limits[0]:
            head, piece = piece.cut(self._fitting(piece, self._limits))
            yield [head]
        if not self._free:
            yield self._sequence()
        self._put(self._free.pop(), piece)

    def rest(self) -> Iterator[list[Piece]]:
        """Sequences of all pieces that still wait; only the last may have much room left."""
        while len(self._free) < len(self._waiting):
            yield self._sequence()

    def _put(self, slot: int, piece: Piece | None) -> None:
        self._waiting[slot] = piece
        self._needs[slot] = piece.needs() if piece else np.inf
        if piece is None:
            self._free.append(slot)

    @staticmethod
    def _fitting(piece: Piece, room: np.ndarray) -> int:
        """How many of a piece's first ids there is room for."""
        return int(min(len(piece.ids), room[0], piece.prompt + room[2])) if room[1] else 0

    def _sequence(self) -> list[Piece]:
        room, placed = self._limits.copy(), []
        while True:
            # What a free slot needs is infinite, so it never fits.
            fitting = np.flatnonzero((self._needs <= room).all(1))
            whole = len(fitting) > 0
            slots = fitting if whole else np.flatnonzero(np.isfinite(self._needs[:, 0]))
            if not len(slots):
                return placed
            slot = int(slots[np.argmax(self._needs[slots] @ (room / self._limits**2))])
            piece, rest = self._waiting[slot], None
            if not whole:
                length = self._fitting(piece, room)
                if not length:
                    return placed
                piece, rest = piece.cut(length)
            placed.append(piece)
            room -= piece.needs()
            self._put(slot, rest)


def pack(df: DataFrame, encoding: tiktoken.Encoding, limits: Limits = Limits()) -> DataFrame:
    """Pack every row of ``df`` (``doc_id``, ``text`` and, for instruction data, ``prompt``) into sequences.

    A row's ids are those of its prompt, which bear no loss, of its text and an end id. Every id lands in exactly one
    piece; one row per piece: ``doc_id``, ``start`` (the row's ids before it), ``length``, ``loss_tokens``, ``doc_tokens`` (ids
    of the whole row), ``sequence_id``, ``offset`` (place in the sequence, without gaps) and ``token_ids`` (little-endian
    unsigned 32-bit integers). Null texts and prompts are empty, so a row has one id at least; repeated rows are
    packed each. Every task fills its sequences on its own, so nothing is shuffled and about one sequence a task is
    not full. Other columns are left out.
    """
    shared = df.sparkSession.sparkContext.broadcast(encoding)
    id_type = df.schema["doc_id"].dataType.simpleString()

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer, number = Packer(limits), TaskContext.get().partitionId() << 33

        def table(sequences: Iterator[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    rows.append((p.doc_id, p.start, len(p.ids), p.needs()[2], p.doc_tokens, number, offset, p.ids.tobytes()))
                    offset += len(p.ids)
                number += 1
            columns = list(zip(*rows)) or [()] * 8
            kinds = [key_type, *[pa.int64()] * 6, pa.binary()]
            names = ["doc_id", "start", "length", "loss_tokens", "doc_tokens", "sequence_id", "offset", "token_ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        def pieces(batch: pa.RecordBatch) -> Iterator[list[Piece]]:
            for doc_id, prompt, text in zip(*batch.columns):
                before = token_ids(shared.value, prompt.as_py())
                ids = np.concatenate([before, token_ids(shared.value, text.as_py()), np.array([END], "<u4")])
                yield from packer.add(Piece(doc_id.as_py(), 0, ids, len(before), len(ids)))

        key_type = None
        for batch in batches:
            key_type = batch.schema.field("doc_id").type
            # Small slices keep what is held at a time small when texts are long.
            for at in range(0, batch.num_rows, 500):
                yield table(pieces(batch.slice(at, 500)))
        if key_type:
            yield table(packer.rest())

    prompt = F.col("prompt") if "prompt" in df.columns else F.lit(None).cast("string")
    return map_batches(
        df.select("doc_id", prompt.alias("prompt"), "text"),
        step,
        f"doc_id {id_type}, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, token_ids binary",
    )


def vocabulary_path(folder: str | None = None) -> str:
    """The file of ranks in ``folder``, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of up to 1,024 tokens, with a checksum of each piece's ids."""
    return pack(documents(spark, data_dir), load_encoding(vocabulary_path())).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
