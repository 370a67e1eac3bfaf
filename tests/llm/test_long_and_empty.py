"""Texts longer than what is handled at a time, and tables without rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from curbside.llm import language_id, mixing, pivot_index, repeated_text, site_quality, warc


def anchor_of_each_window(data, length):
    start, windows, place, anchor = repeated_text.anchors(data, length)
    assert start.tolist() == np.concatenate([[0], np.cumsum(windows)[:-1]]).tolist()
    return np.repeat(place, windows).tolist(), np.repeat(anchor, windows).tolist()


@pytest.mark.parametrize("segment", [1, 100, 1_000])
def test_anchors_do_not_depend_on_segments(monkeypatch, segment):
    data = bytes(random.Random(1).choices(b"abc ", k=2_300)) + b"la " * 200
    whole = anchor_of_each_window(data, 150)
    assert len(whole[0]) == len(data) - 149
    monkeypatch.setattr(repeated_text, "SEGMENT", segment)
    assert anchor_of_each_window(data, 150) == whole


def test_grams_of_long_texts(monkeypatch):
    text = "".join(random.Random(2).choices("abcdé ", k=5_000))
    buckets, counts = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "PIECE", 1_000)
    in_pieces = dict(zip(*map(np.ndarray.tolist, language_id.gram_counts(text))))
    # Only grams that run across the four places between pieces, or end there, are counted otherwise.
    assert sum(abs(in_pieces.get(b, 0) - n) for b, n in zip(buckets.tolist(), counts.tolist())) <= 4 * 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int, good boolean")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    responses = spark.createDataFrame([], "headers map<string,string>, block binary")
    assert site_quality.score_quality(docs, labels, ["source", "lang"]).count() == 0
    assert mixing.mix(docs, labels).count() == 0 and mixing.keep_mixed(docs, labels).columns == docs.columns
    assert pivot_index.near_vectors(vectors).count() == 0
    assert warc.derive_records(responses).count() == 0


def test_unreachable_targets_are_reported(spark, caplog):
    # Both domains share every document equally, so they cannot get different totals.
    members = spark.createDataFrame([([0.5, 0.5], 10)] * 20, "posterior array<double>, n_words long")
    rates = members.select(mixing.fit_rates(members, [100.0, 50.0]).alias("rate")).collect()
    assert all(r.rate == pytest.approx(0.75) for r in rates)
    assert "missed by [25.0, -25.0]" in caplog.text
