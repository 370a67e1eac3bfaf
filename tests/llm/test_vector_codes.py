"""Codebooks and codes against plain rounds that compare every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from curbside.llm import vector_codes


def plain_rounds(vectors, n_entries, rounds):
    """Codes, errors and codebooks, comparing everything in each round."""
    parts = [[tuple(v[p * len(v) // 4 : (p + 1) * len(v) // 4]) for v in vectors] for p in range(4)]
    books = [list(column[:n_entries]) for column in parts]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for column, book in zip(parts, books):
            found = [nearest(part, book)[1] for part in column]
            for k in set(found):
                members = [part for part, code in zip(column, found) if code == k]
                book[k] = tuple(sum(values) // len(members) for values in zip(*members))
    final = [[nearest(part, book) for part in column] for column, book in zip(parts, books)]
    return [list(row) for row in zip(*final)], books


@pytest.mark.parametrize("n_entries", [4, 40])
def test_codes_equal_plain_rounds(spark, n_entries):
    rng = np.random.default_rng(3)
    vectors = rng.normal(scale=0.01, size=(300, 8)).round(3)
    vectors[100:180] = vectors[5]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)]
    # Left out: no vector, or one that is not finite.
    rows += [(-1, None, 1), (-2, [math.nan] * 8, 1), (-3, [None] * 8, 1), (-4, [math.inf] * 8, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    coded, books = vector_codes.compress(df, n_entries=n_entries, rounds=3)
    expected, entries = plain_rounds([[math.floor(1024 * x) for x in v] for v in vectors.tolist()], n_entries, 3)
    assert books.tolist() == [[list(e) for e in book] for book in entries]
    found = {r.vec_id: list(zip(r.errors, r.codes)) for r in coded.collect()}
    assert found == dict(enumerate(expected))


def test_only_moved_entries_are_compared():
    rng = np.random.default_rng(4)
    for _ in range(200):
        parts, book = rng.integers(-4, 4, (30, 2)), rng.integers(-4, 4, (6, 2))
        codes, errors = vector_codes.assign(parts, book, np.ones(6, bool), np.zeros(30, int), np.zeros(30, int))
        moved = rng.random(6) < 0.4
        book[moved] = rng.integers(-4, 4, (moved.sum(), 2))
        codes, errors = vector_codes.assign(parts, book, moved, codes, errors)
        distances = ((parts[:, None] - book[None]) ** 2).sum(2)
        assert codes.tolist() == distances.argmin(1).tolist() and errors.tolist() == distances.min(1).tolist()


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int, codes string"
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1, "x"), (1, [1.0, 2.0, 3.0], 1, "x"), (None, [], None, "x"), (2, [3e38] * 5, 1, "x")], schema)
    rows = vector_codes.compress(df)[0].collect()
    assert len(rows) == 4 and all(sum(r.errors) == 0 for r in rows)
    assert vector_codes.compress(df.limit(0))[0].count() == 0
    assert vector_codes._distances(np.array([[1 << 25, 0]]), np.array([[-(1 << 25), 1]])).tolist() == [[(1 << 52) + 1]]
