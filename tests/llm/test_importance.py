"""Importance resampling against a plain version that sorts everything."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbside.llm import importance


def plain_scores(docs, target, longest_run, buckets):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(" ".join(words[i : i + k]).encode()) % buckets for k in range(1, longest_run + 1) for i in range(len(words) - k + 1)], len(words)

    source, wanted = (Counter(b for text in texts for b in runs(text)[0]) for texts in ([t for _, t in docs], target))
    s_total, t_total = source.total() + buckets, wanted.total() + buckets
    for doc_id, text in docs:
        found, n_words = runs(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_total / ((source[b] + 1) * t_total))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        yield doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


@pytest.mark.parametrize("longest_run, copies, percent", [(1, 0, 10), (2, 40, 37), (1, 500, 60)])
def test_drawn_documents_equal_plain_sort(spark, longest_run, copies, percent):
    rng = random.Random(copies)
    texts = [" ".join("".join(rng.choices("abcDEÉß7-_", k=rng.randint(1, 4))) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    docs = [*enumerate([*texts, None, "", "\x00\x7f -"]), *[(7, "same words again " * 9)] * copies, (None, texts[1] * 3)]
    target = [*texts[:9], None]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(4)
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    rows = importance.resample(df, aims, percent=percent, longest_run=longest_run, buckets=50).collect()
    expected = list(plain_scores(docs, target, longest_run, 50))
    assert Counter(tuple(r)[:5] for r in rows) == Counter(expected)
    eligible = sorted((-e[4], e[0] is None, e[0] or 0) for e in expected if e[1] >= 20)
    drawn = sorted((r.rank, -r.score, r.doc_id is None, r.doc_id or 0) for r in rows if r.rank)
    assert drawn == [(i + 1, *e) for i, e in enumerate(eligible[: percent * len(eligible) // 100])]


def test_cutoff(spark):
    rng = random.Random(2)
    for spread in (1, 50, 1 << 62):
        values = sorted((rng.randint(-spread, spread) for _ in range(80)), reverse=True)
        rows = spark.createDataFrame([(v,) for v in values], "v long")
        for wanted in (1, 33, 80):
            cut = values[wanted - 1]
            assert importance._cutoff(rows, "v", wanted) == (cut, sum(v > cut for v in values))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    empty = docs.limit(0)
    assert [tuple(r) for r in importance.resample(docs, empty).select("doc_id", "n_features", "rank").collect()] == [(1, 1, None)]
    assert importance.resample(empty, docs).count() == 0
    assert importance.resample(docs.withColumn("text", F.lit("a " * 30)), empty, percent=100).first()["rank"] == 1
