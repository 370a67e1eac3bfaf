"""Packing into sequences: exact ids against another tokenizer library, limits kept and little padding."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
import pytest

from curbside.llm import packing


@pytest.fixture(scope="module")
def encoding():
    return packing.load_encoding(packing.vocabulary_path())


def made_up_texts(n, seed=1):
    rng = random.Random(seed)
    letters = "abcdethinors  'sTE\n\té你🙂0129.,"
    return ["".join(rng.choices(letters, k=rng.choice([0, 3, 40, 400, 9000]))) for _ in range(n)]


def check_sequences(rows, limits, loss_starts=collections.defaultdict(int)):
    """Every id lies in one piece, offsets have no gaps and no sequence exceeds a limit."""
    at = collections.defaultdict(list)
    for r in rows:
        at[r.doc_id].append((r.start, r.length, r.doc_tokens))
        assert len(r.token_ids) == 4 * r.length
        assert r.loss_tokens == max(0, r.start + r.length - max(r.start, loss_starts[r.doc_id]))
    for pieces in at.values():
        end = 0
        for start, length, total in sorted(pieces):
            assert start == end and length > 0
            end += length
        assert end == total
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        offset = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == offset
            offset += r.length
        assert offset <= limits.tokens and len(pieces) <= limits.segments
        assert sum(r.loss_tokens for r in pieces) <= limits.loss_tokens
    return sequences


def test_packed_ids_equal_the_library(spark, encoding):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*made_up_texts(300), "x<|endoftext|>y", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack(df, encoding).collect()
    limits = packing.Limits()
    sequences = check_sequences(rows, limits)
    ids = collections.defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids[r.doc_id] += bytes(r.token_ids)
    for i, text in enumerate(texts):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(ids[i], "<u4").tolist() == expected
    # All but the last sequence of each task are full.
    assert sum(sum(r.length for r in s) < limits.tokens for s in sequences.values()) <= 3


def test_limits_on_segments_and_loss(spark, encoding):
    # Made-up chat turns: long prompts with short answers, and the other way round.
    turns = [("question " * (i % 90), "answer " * (90 - i % 90)) for i in range(400)] + [(None, "yes")] * 300
    df = spark.createDataFrame([(i, p, t, "more") for i, (p, t) in enumerate(turns)], "doc_id long, prompt string, text string, start string")
    limits = packing.Limits(tokens=512, segments=6, loss_tokens=256)
    rows = packing.pack(df.coalesce(1), encoding, limits).collect()
    starts = {i: len(packing.token_ids(encoding, p)) for i, (p, _) in enumerate(turns)}
    sequences = check_sequences(rows, limits, starts)
    total = np.array([[sum(r.length for r in s), len(s), sum(r.loss_tokens for r in s)] for s in sequences.values()])
    bound = np.ceil(total.sum(0) / [512, 6, 256]).max()
    assert len(sequences) <= 1.15 * bound


def test_long_texts_are_encoded_in_parts(encoding, monkeypatch):
    texts = [t for t in made_up_texts(60, 2) if t]
    whole = [packing.token_ids(encoding, t).tolist() for t in texts]
    monkeypatch.setattr(packing, "PART", 7)
    assert [packing.token_ids(encoding, t).tolist() for t in texts] == whole


def test_odd_rows(spark, encoding):
    df = spark.createDataFrame([(None, "a"), (1, None), (1, None), (1, "b c")], "doc_id long, text string")
    rows = packing.pack(df.coalesce(1), encoding).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 2), (1, 1), (1, 1), (1, 3)]
    assert zlib.crc32(b"\0\0\0\0") in {zlib.crc32(bytes(r.token_ids)) for r in rows}
    assert packing.pack(df.limit(0), encoding).count() == 0
