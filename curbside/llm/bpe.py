"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A sequence of tokens is the encoding of a word exactly if each pair of neighbours is what encoding the
two together would give. So every prefix of a word has one last token: an automaton lists the tokens
that end at each position, the pair test picks the right one, and following those last tokens back
from the end gives the encoding. A word of any length takes one pass.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from curbside.llm.work import documents, map_batches

VOCABULARY_FILE = "word_bpe_49k.json"
# Entries that one process keeps in each of its three memories (chunks, words, token pairs).
REMEMBERED = 300_000
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")
# Control characters that Python splits at but that are no white space in Unicode.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
# Stands for the end of a word; no byte is written as a space in the vocabulary.
_END = " "


def _byte_characters() -> str:
    """The character that stands for each byte in the vocabulary: itself if printable, else 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


def _remember(memory: dict, key, value):
    """Keep an entry for later, except long words; a full memory starts afresh."""
    if len(memory) >= REMEMBERED:
        memory.clear()
    if len(key) <= 64:
        memory[key] = value
    return value


class BpeCodec:
    """Encodes text and decodes ids with a word-level BPE vocabulary in the ``tokenizers`` JSON format.

    Text is composed (NFC) and lower-cased; white space separates words and is dropped. Strings of
    special tokens in a text become their ids.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._prepare()

    def __getstate__(self) -> str:
        return self._definition

    def __setstate__(self, definition: str) -> None:
        self._definition = definition
        self._prepare()

    @classmethod
    def load(cls, path: str) -> BpeCodec:
        """Read a vocabulary file."""
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def _prepare(self) -> None:
        spec = json.loads(self._definition)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        written = model["vocab"]
        self._tokens: dict[int, str] = {i: token for token, i in written.items()}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._tokens.update({i: token for token, i in self._special.items()})
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self._bytes = dict(enumerate(_byte_characters()))
        self._rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = written[left], written[right]
            self._rank[pair] = rank
            parts.setdefault(written[left + right], (*pair, rank))
        # What stands at a token's left and right edge while it is put together: each piece with
        # the rank of the merge that ends it. The whole token is last and never ends.
        self._edges: tuple[dict[int, list], dict[int, list]] = ({}, {})
        never = len(self._rank)
        for side in (0, 1):
            for token in written.values():
                chain, whole, ends = [(token, never)], token, never
                while whole in parts:
                    ends = parts[whole][2]
                    whole = parts[whole][side]
                    chain.append((whole, ends))
                self._edges[side][token] = chain[::-1]
        self._automaton = ahocorasick.Automaton()
        for token, i in written.items():
            text = token[: -len(suffix)] + _END if token.endswith(suffix) else token
            self._automaton.add_word(text, (i, len(text)))
        self._automaton.make_automaton()
        self._chunks: dict[str, bytes] = {}
        self._encoded: dict[str, bytes] = {}
        self._pairs: dict[tuple[int, int], bool] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether encoding both tokens' text together gives just these two tokens.

        Merges run by rank, leftmost first. At each moment one piece of each token touches the
        border; the tokens stay apart if those pieces always end before they could be merged.
        """
        before, after = self._edges[1][left], self._edges[0][right]
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = before[i], after[j]
            rank = self._rank.get((x, y))
            if rank is not None and rank < x_ends and rank <= y_ends:
                return False
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1
            if i == len(before) or j == len(after):
                return True

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode("utf-8").decode("latin-1").translate(self._bytes) + _END
        last: list[int | None] = [None] * (len(symbols) + 1)
        begins = [0] * (len(symbols) + 1)
        pairs = self._pairs
        for at, (token, length) in self._automaton.iter(symbols):
            end, start = at + 1, at + 1 - length
            if last[end] is not None:
                continue
            if start:
                pair = last[start], token
                if pair[0] is None:
                    continue
                apart = pairs.get(pair)
                if apart is None:
                    apart = _remember(pairs, pair, self._stay_apart(*pair))
                if not apart:
                    continue
            last[end], begins[end] = token, start
        ids, end = [], len(symbols)
        while end:
            ids.append(last[end])
            end = begins[end]
        return struct.pack(f"<{len(ids)}I", *ids[::-1])

    def _encode_chunk(self, chunk: str) -> bytes:
        out = []
        for word in self._words.findall(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()):
            ids = self._encoded.get(word)
            out.append(_remember(self._encoded, word, self._encode_word(word)) if ids is None else ids)
        return b"".join(out)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of the whole text; none for null."""
        known, out = self._chunks, []
        for part in self._special_pattern.split(text or "") if self._special_pattern else [text or ""]:
            if part in self._special:
                out.append(struct.pack("<I", self._special[part]))
                continue
            for chunk in _WHITE_SPACE.split(part) if _SEPARATORS.search(part) else part.split():
                ids = known.get(chunk)
                out.append(_remember(known, chunk, self._encode_chunk(chunk)) if ids is None else ids)
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' text, special ones included, separated by single spaces; unknown ids are dropped."""
        return " ".join([self._tokens[i] for i in ids.tolist() if i in self._tokens])


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode(df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add ``token_ids`` (array of int) for ``text`` to every row; null and empty texts get an empty array.

    An input column of that name is replaced.
    """
    df = df.drop("token_ids")
    shared = df.sparkSession.sparkContext.broadcast(codec)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) + ", token_ids array<int>"

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [shared.value.encode(text.as_py()).astype(np.int32) for text in batch.column("text")]
            column = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "token_ids"])

    return map_batches(df, step, schema)


def round_trip(df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Encode and decode every ``text`` and return digests, one row per input row.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (decoded text in UTF-8).
    """
    shared = df.sparkSession.sparkContext.broadcast(codec)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = shared.value.encode(text.as_py())
                decoded = shared.value.decode(ids).encode("utf-8")
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            n, of_ids, of_text = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = df.schema["doc_id"].dataType.simpleString()
    return map_batches(
        df.select("doc_id", "text"), step, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return round_trip(documents(spark, data_dir), BpeCodec.load(vocabulary_path()))
