"""Operators on texts, compared with plain brute-force versions on small tables."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from curbside.llm import bpe, language_id, mixing, quality_rules, repeated_text, simhash, site_quality
from curbside.llm.suffix_array import repeated_starts, suffix_array

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, texts, lang="en"):
    rows = [(i, t, lang, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n))


def test_suffix_array():
    rng = np.random.default_rng(1)
    for _ in range(300):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(0, 40)), 0)
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        grams = collections.Counter(tuple(text[i : i + 3].tolist()) for i in range(len(text) - 2))
        expected = [grams[tuple(text[i : i + 3].tolist())] > 1 for i in range(len(text))]
        assert repeated_starts(text, 3).tolist() == expected


def removed_bytes(texts, length=400, least_words=0):
    """Every byte in a string of so many bytes that starts at two places or more."""
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        for a, b in edges.reshape(-1, 2):
            gone[a:b] = len(d[a:b].split()) >= least_words
        yield bytes(np.frombuffer(d, np.uint8)[~gone]), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())


@pytest.mark.parametrize("cells_per_core, length, least_words", [(2_000, 400, 0), (1, 400, 0), (2_000, 150, 40), (1, 64, 0)])
def test_repeated_passages(spark, monkeypatch, cells_per_core, length, least_words):
    monkeypatch.setattr(repeated_text, "CELLS_PER_CORE", cells_per_core)
    rng = random.Random(3)
    passage, edge = words(rng, 150), words(rng, 200)[: length + 1]
    texts = [words(rng, 60) + passage + words(rng, 50) for _ in range(5)]
    texts += [words(rng, 90), edge + "x" + words(rng, 9), "é" + edge, edge[: length - 1] + "?", "la " * 300, "", None, texts[0], texts[0]]
    texts += [words(rng, 20) + passage[:200] + "." + passage[300:480] for _ in range(3)]
    docs = docs_of(spark, texts).union(docs_of(spark, texts[:1]))
    rows = repeated_text.without_repeats(docs.select("doc_id", "text"), length, least_words).collect()
    expected = collections.defaultdict(set)
    for i, result in zip([*range(len(texts)), 0], removed_bytes([*texts, texts[0]], length, least_words)):
        expected[i].add(result)
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert expected[r.row.doc_id] == {(bytes(r.kept), r.n_removed, r.n_spans)}, r.row.doc_id


def test_short_words_in_repeated_passages(spark):
    rng = random.Random(12)
    passage, few = " ".join(rng.choices("abcdefgh", k=80)), "".join(rng.choices("abcdefgh ", weights=[1] * 8 + [0.5], k=500))
    texts = [words(rng, 30) + " " + part + " " + words(rng, 30) for part in (passage, few) for _ in range(2)]
    left = {r.doc_id: r.text for r in repeated_text.cut_repeats(docs_of(spark, texts)).collect()}
    assert len(few.split()) < 51 and [len(texts[i]) - len(left[i]) >= 150 for i in range(4)] == [True, True, False, False]


# Names that the steps use inside, as columns of the input.
CLASHING = ["key", "_key", "spans", "kept", "row", "n_bytes", "n_words", "posterior", "domain", "rate", "print", "group", "component_id", "pieces", "class"]


@pytest.mark.parametrize("stage", ["repeats", "near_duplicates", "mixing", "language", "tokens"])
def test_columns_with_clashing_names(spark, stage):
    docs, labels = labelled(spark)
    named = docs.select("*", *[F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")).alias(c) for c in CLASHING])
    stages = {
        "repeats": repeated_text.cut_repeats,
        "near_duplicates": simhash.one_per_group,
        "mixing": lambda d: mixing.keep_mixed(d, labels),
        "language": language_id.keep_identified,
        "tokens": lambda d: bpe.encode(d, bpe.BpeCodec.load(bpe.vocabulary_path())).drop("token_ids"),
    }
    left = stages[stage](named)
    assert left.columns == named.columns
    rows = left.collect()
    assert len(rows) > 100 and all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING)


def test_simhash_groups(spark):
    rng = random.Random(5)
    base = words(rng, 400)
    texts = [base, base + " end", base.upper(), words(rng, 400), words(rng, 2), "", None, " \t", "a", base]
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs_of(spark, texts)).select("key.id", "print", "component_id").toDF("doc_id", "print", "component_id").collect()}
    prints = {i: r.print & (2**64 - 1) for i, r in rows.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    assert {i: r.component_id for i, r in rows.items()} == group
    assert group[9] == group[2] == 0 and prints[5] == prints[6] == prints[7] == 0
    kept = simhash.one_per_group(docs_of(spark, texts).union(docs_of(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    nameless = docs_of(spark, [base, base]).withColumn("doc_id", F.lit(None).cast("long"))
    assert simhash.one_per_group(nameless).count() == 1


def test_fingerprint_takes_the_majority_of_shingle_hashes():
    rng = random.Random(6)
    texts = [None, "", " \t", "A", "a b c", "a b c d", "a\x0bb\x0cc\td\nE", "\x1c \x85 É é ß", words(rng, 500), "one two " * 40_000]
    for text in texts:
        for length in (1, 4):
            parts = (text or "").encode().lower().split()
            n = max(1, len(parts) - length + 1) if parts else 0
            hashes = collections.Counter(xxhash.xxh64_intdigest(b" ".join(parts[i : i + length]), simhash.HASH_SEED) for i in range(n))
            ones = [sum(times for value, times in hashes.items() if value >> bit & 1) for bit in range(64)]
            assert simhash.fingerprint(text, length) == sum(1 << bit for bit in range(64) if 2 * ones[bit] > n)


def test_fingerprint_needs_little_memory_per_word():
    text = "one two three " * 100_000
    tracemalloc.start()
    try:
        simhash.fingerprint(text)
        assert tracemalloc.get_traced_memory()[1] < 30 * len(text)
    finally:
        tracemalloc.stop()


def test_near_links_equal_brute_force():
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    prints = np.unique(np.concatenate([seeds, seeds ^ np.uint64(0b1011), seeds[:50] ^ np.uint64(1 << 40)]))
    a, b = simhash.near_links(prints, prints, 4)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    assert {*a.tolist()} | {*b.tolist()} == {*prints[near.sum(1) > 1].tolist()}
    assert (np.bitwise_count(a ^ b) <= 8).all()


def test_only_prints_with_near_part_counts_are_compared(monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    rng = np.random.default_rng(3)
    left, right = rng.integers(0, 1 << 63, (2, 400), dtype=np.uint64)
    right[:60] = left[0] ^ np.uint64(1 << 20)  # many with equal counts fill more than one tile
    counts = [np.bitwise_count(p.view(np.uint16).reshape(-1, 4)).astype(int) for p in (left, right)]
    wanted = np.abs(counts[0][:, None] - counts[1][None]).sum(2) <= 4
    compared = np.zeros((400, 400), int)
    for rows, columns in simhash.tiles(left, right, 4):
        assert len(rows) * len(columns) <= 16
        compared[np.ix_(rows, columns)] += 1
    assert (compared == wanted).all()
    far = [np.array([n], np.uint64) for n in (0, 2**64 - 1)]
    assert not list(simhash.tiles(*far, 4))


def test_quality_rules(spark):
    rng = random.Random(4)
    texts = [words(rng, 80, "ab") + "\n" + words(rng, 5) for _ in range(20)]
    texts += ["a b c a b c", "x x x x x", "\n\n a\n a\nb\n a", "# $ <a> |", "", None, "\x1c é\x0bñ", "one two " * 5000]
    rows = quality_rules.rule_ledger(docs_of(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        times = collections.Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if times[g] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
    ledger = spark.createDataFrame([(1,), (1,), (3,), (4,), (0,)], "failed_rules long")
    cost = {r.rule: (r.failed, r.regained) for r in quality_rules.rule_ablation(ledger, "base").collect()}
    assert cost == {"few_words": (3, 2), "repeated_phrases": (1, 0)}


def test_language_id(spark):
    rng = random.Random(6)
    texts = [(words(rng, 30, "abcde"), "xx") if i % 2 else (words(rng, 30, "defgh"), "yy") for i in range(200)]
    docs = spark.createDataFrame([(i, t, g) for i, (t, g) in enumerate(texts)], "doc_id long, text string, lang string")
    model = language_id.fit(docs.filter("doc_id < 150"))
    odd = spark.createDataFrame([(200, None, "xx"), (201, "12 + 3", "xx"), (202, "", None)], docs.schema)
    rows = language_id.identify(docs.filter("doc_id >= 150").union(odd), model).collect()
    assert all(r.lang_pred == r.lang for r in rows[:50]) and all(0 <= r.score <= 1 for r in rows)
    assert [(r.lang_pred, r.score) for r in rows[50:]] == [("und", 0.0)] * 3
    assert language_id.fit(docs.limit(0)).predict("text") == ("und", 0.0)


def test_bpe_equals_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.vocabulary_path()
    codec, library = bpe.BpeCodec.load(path), tokenizers.Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    rng = random.Random(7)
    letters = "abcdethinors'sTE ΣσİÉ é́ñ12٣\x1c\x85 <|>!,.—你🙂ß\x00\n\t"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(2000)]
    texts += ["a" * 5000, "x<|endoftext|>y", "<|ENDOFTEXT|>", "", None]
    for text in texts:
        expected = library.encode(text or "", add_special_tokens=False).ids
        ids = codec.encode(text)
        assert ids.tolist() == expected, text
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False)
    rows = bpe.round_trip(docs_of(spark, texts[-6:]), codec).orderBy("doc_id").collect()
    assert rows[-1].n_tokens == 0 and rows[-1].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert bpe.encode(docs_of(spark, ["", None]), codec).first().token_ids == []


def labelled(spark):
    # Made-up texts: "bad" ones hold a telling word.
    rng = random.Random(8)
    texts = [words(rng, 60) + (" rubbish" if i % 4 == 0 else "") for i in range(240)]
    docs = docs_of(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 240, 2)] + [(1, None, 0)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_site_quality(spark):
    docs, labels = labelled(spark)
    good = labels.select("doc_id", (F.col("toxic") == 0).alias("good"))
    rows = site_quality.score_quality(docs, good, ["source", "lang"]).collect()
    assert len(rows) == 242
    right = [r.kept == (r.doc_id % 4 != 0) for r in rows if r.doc_id < 240 and r.doc_id % 2]
    assert sum(right) / len(right) > 0.95
    # A site of one document leans on the others; a large one speaks for itself.
    sites = [("big", 0.9)] * 400 + [("bad", 0.1)] * 400 + [("one", 0.5), (None, 0.5)]
    prior = site_quality.site_posteriors(spark.createDataFrame(sites, "host string, chance double"), ["host"])
    mean = {r.host: r.p for r in prior.groupBy("host").agg(F.avg("prior").alias("p")).collect()}
    assert mean["big"] > 0.85 and mean["bad"] < 0.15 and abs(mean["one"] - 0.5) < 0.05 and abs(mean[None] - 0.5) < 0.01


def test_site_quality_of_web_addresses(spark):
    docs, labels = labelled(spark)
    # Made-up addresses, some of them malformed.
    odd = {
        "http://Example.org/a/b": ("example.org", "a"),
        "https://u:p@example.org:8080/a/?q=/x/": ("example.org", "a"),
        "http://example.org": ("example.org", ""),
        "http://example.org/a": ("example.org", ""),
        "http://my_site.example/a/b": ("my_site.example", "a"),
        "http://example.org/a b/c|d": ("example.org", "a b"),
        "http://[::1]/a/": ("[::1]", "a"),
        "no address": (None, None),
        "": (None, None),
        None: (None, None),
    }
    urls = list(odd)
    at = F.element_at(F.array(*map(F.lit, urls)), (F.coalesce("doc_id", F.lit(0)) % len(urls) + 1).cast("int"))
    placed = docs.withColumn("url", at).select("doc_id", "text", *site_quality.url_levels())
    good = labels.select("doc_id", (F.col("toxic") == 0).alias("good"))
    rows = site_quality.score_quality(placed, good, ["host", "path"]).collect()
    assert sorted(r.doc_id for r in rows) == list(range(242))
    assert {urls[r.doc_id % len(urls)]: (r.host, r.path) for r in rows} == odd
    assert all(0 < r.prior < 1 and 0 <= r.quality <= 1 for r in rows)


def test_mixing_meets_its_targets(spark):
    rng = np.random.default_rng(9)
    posterior = rng.dirichlet([0.2, 0.2, 0.2], 500)
    members = spark.createDataFrame([(p.tolist(), int(n)) for p, n in zip(posterior, rng.integers(0, 900, 500))], "posterior array<double>, n_words long")
    now = [sum(r) for r in zip(*[(np.array(m.posterior) * m.n_words).tolist() for m in members.collect()])]
    targets = [now[0], 0.4 * now[1], 0.5 * now[2]]
    used = members.withColumn("rate", mixing.fit_rates(members, targets)).collect()
    totals = sum(np.array(r.posterior) * r.n_words * r.rate for r in used)
    assert min(r.rate for r in used) >= 0
    assert np.abs(totals - targets).max() <= 2 * mixing.TOLERANCE * sum(targets)
    docs, labels = labelled(spark)
    assert mixing.mix(docs, labels).count() == 242
    assert mixing.keep_mixed(docs, labels.limit(0)).count() == 242


def test_toxic_documents_are_dropped(spark):
    docs, labels = labelled(spark)
    kept = {r.doc_id for r in mixing.keep_mixed(docs, labels).collect()}
    assert not [i for i in kept if i < 240 and i % 4 == 0]
    assert len([i for i in kept if i < 240 and i % 4]) >= 0.95 * 180


def test_empty_tables(spark):
    docs = docs_of(spark, ["x"]).limit(0)
    codec = bpe.BpeCodec.load(bpe.vocabulary_path())
    for result in (
        repeated_text.cut_repeats(docs), simhash.one_per_group(docs), language_id.keep_identified(docs),
        quality_rules.rule_ledger(docs), bpe.encode(docs, codec),
    ):
        assert result.count() == 0
