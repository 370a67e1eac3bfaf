"""Mix documents to target token totals per domain, when domains are only known by a classifier.

Every document belongs to each domain with some probability. Each gets a rate, the expected number of
times it is used, so that the expected tokens of every domain match a target: nonnegative least
squares, solved by projected gradient steps. A step changes a document's rate only through its own
probabilities and one number per domain, so a step is one aggregation to as many sums as there are domains.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.text_classifier import classify, fit
from curbside.llm.work import documents, keyed_rows, row_key, written

# Wanted shares of the training tokens. The total leaves every clean document in, with a little to spare.
SHARES = {"clean": 0.94, "poor": 0.03, "toxic": 0.03}
SPARE = 1.1
# Chance of belonging to an unwanted domain from which on a document is dropped. Well below one half, since an
# unwanted document that stays does more harm than a good one that goes.
LEAST_UNWANTED = 0.2
STEPS = 15
# Largest miss of a target, as a share of all wanted tokens.
TOLERANCE = 1e-3
_LOG = logging.getLogger(__name__)


def domain() -> Column:
    """Domain of a row of the label table; null if a label is missing."""
    return (
        F.when(F.col("toxic").isNull() | F.col("quality").isNull(), None)
        .when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "poor")
        .otherwise("clean")
    )


def _rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after the given steps, starting from one."""
    rate = F.lit(1.0)
    for step in steps:
        change = sum((F.col("posterior")[k] * float(v) for k, v in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate + change)
    return rate


def fit_rates(members: DataFrame, targets: list[float]) -> Column:
    """The rate as a column over ``posterior`` (array of double) and ``n_words`` of ``members``.

    ``targets`` are token totals in the order of ``posterior``. If they cannot all be met with nonnegative
    rates, the result comes as near as possible in the least-squares sense, and a warning names what is missing.
    """
    n = len(targets)
    token = F.col("n_words").cast("double")
    p = [F.col("posterior")[k] for k in range(n)]
    moments = members.agg(*[F.sum(token * p[i] * p[j]).alias(f"m{i}_{j}") for i in range(n) for j in range(n)]).first()
    scale = np.linalg.pinv(np.array([x or 0.0 for x in moments]).reshape(n, n))
    wanted, steps = np.array(targets), []
    while True:
        used = members.withColumn("used", token * _rate(steps))
        totals = used.agg(*[F.sum(F.col("used") * p[k]).alias(f"t{k}") for k in range(n)]).first()
        missing = wanted - np.array([x or 0.0 for x in totals])
        if np.abs(missing).max() <= TOLERANCE * max(wanted.sum(), 1.0):
            break
        if len(steps) == STEPS:
            _LOG.warning("Token targets %s are missed by %s", wanted.round().tolist(), missing.round().tolist())
            break
        steps.append(scale @ missing)
    return _rate(steps)


def mix(df: DataFrame, labels: DataFrame, shares: dict[str, float] = SHARES, spare: float = SPARE, unwanted: str | None = None) -> DataFrame:
    """Rates of all rows of ``df`` (columns ``doc_id`` and ``text``).

    Returns ``key`` (see ``row_key``), ``n_words``, ``domain`` (the likeliest), ``posterior`` (per domain, in
    alphabetical order), ``rate`` and ``kept``: a document is kept with its rate as probability, always from one
    on. The choice hangs on the row's own hash. ``shares`` names every domain of ``labels``; the token total is
    ``spare`` times what fills the share of the first one with all it has. Empty texts count no tokens.
    Documents that may well belong to the domain ``unwanted`` get the rate zero, whatever its share.
    """
    named = labels.select("doc_id", domain().alias("class")).filter("class is not null")
    first = next(iter(shares))
    model = fit(df, named, otherwise=first)
    members = written(classify(df.select(row_key().alias("key"), "text"), model), "domain-posteriors")
    place = model.classes.index(first) if first in model.classes else 0
    own = members.agg(F.sum(F.col("n_words") * F.col("posterior")[place])).first()[0] or 0.0
    total = spare * own / shares[first]
    rate = fit_rates(members, [total * shares[c] for c in model.classes])
    if unwanted in model.classes:
        rate = F.when(F.col("posterior")[model.classes.index(unwanted)] < LEAST_UNWANTED, rate).otherwise(0.0)
    likeliest = F.array_position("posterior", F.array_max("posterior")).cast("int")
    chance = F.pmod(F.xxhash64("key", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return members.select(
        "key",
        "n_words",
        F.element_at(F.array(*map(F.lit, model.classes)), likeliest).alias("domain"),
        "posterior",
        rate.alias("rate"),
    ).withColumn("kept", chance < F.col("rate"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate of every document for a mix of 94 % clean, 3 % poor and 3 % toxic tokens.

    One row per document: ``doc_id``, ``n_words``, ``domain``, ``rate`` and ``kept``.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return mix(documents(spark, data_dir), labels).select(F.col("key.id").alias("doc_id"), "n_words", "domain", "rate", "kept")


def keep_mixed(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the mix keeps, each once and none that seem toxic, columns unchanged."""
    kept = mix(docs, labels, unwanted="toxic").filter("kept").select("key").distinct()
    return keyed_rows(docs).join(kept, "key", "left_semi").select("row.*")
