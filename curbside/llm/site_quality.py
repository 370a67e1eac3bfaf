"""Document quality from the text and from the site it comes from, by hierarchical empirical Bayes.

A classifier judges each text. Its judgements are averaged per host and per section (path) of the
host. Sites with few documents say little, so each section is shrunk toward its host and each host toward
the whole corpus; how strongly follows from how much sites really differ. The site's share of good
documents then serves as the prior for the text's own evidence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.text_classifier import classify, fit
from curbside.llm.warc import plain_text
from curbside.llm.work import documents, map_batches, written

LEAST_QUALITY = 0.5
# Bounds of the number of documents that a prior counts for.
PRIOR_BOUNDS = (2.0, 10_000.0)


def url_levels(url: str = "url") -> list[Column]:
    """Host and first path segment of a web address, as columns ``host`` and ``path``.

    Both are null without a host. Addresses that break the URL syntax, as many on the web do, are split too.
    """
    host = F.nullif(F.regexp_extract(url, r"^(?:[^/?#]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]+)", 1), F.lit(""))
    path = F.regexp_extract(url, r"^[^/?#]*//[^/?#]*/([^/?#]*)/", 1)
    return [F.lower(host).alias("host"), F.when(host.isNotNull(), path).alias("path")]


def _log_odds(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def _prior_size(sites: DataFrame) -> float:
    """How many documents the level above counts for, by the method of moments.

    The more the sites' means differ beyond chance, the less a site leans on the level above. ``sites`` has
    the number of documents ``n``, the sum of their chances ``good`` and the mean above, ``above``.
    """
    noise = F.col("above") * (1 - F.col("above"))
    row = sites.filter("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("above"), 2)).alias("spread"),
        F.sum(noise).alias("chance"),
        F.sum(F.col("n") * noise).alias("most"),
    ).first()
    if not row["most"]:
        return PRIOR_BOUNDS[1]
    excess = max((row["spread"] - row["chance"]) / row["most"], 1e-9)
    return min(max(1 / excess - 1, PRIOR_BOUNDS[0]), PRIOR_BOUNDS[1])


def site_posteriors(scored: DataFrame, levels: list[str], chance: str = "chance") -> DataFrame:
    """Add ``prior``: the share of good documents to expect at a row's site, from the other rows there.

    ``levels`` are columns from the broadest to the narrowest site. A row with a null at some level takes
    the estimate of the level above. ``chance`` is the classifier's probability that a row is good.
    """
    average = scored.agg(F.avg(chance)).first()[0]
    scored = scored.withColumn("prior", F.lit(average if average is not None else 0.5))
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        sites = (
            scored.dropna(subset=keys)
            .groupBy(*keys)
            .agg(F.count("*").alias("n"), F.sum(chance).alias("good"), F.avg("prior").alias("above"))
        )
        size = _prior_size(sites)
        own = (F.col("good") - F.col(chance) + size * F.col("prior")) / (F.col("n") - 1 + size)
        scored = scored.join(sites, keys, "left").withColumn("prior", F.coalesce(own, "prior")).drop("n", "good", "above")
    return scored


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path`` and visible ``text`` of web pages (``page_id``, ``url``, ``html``)."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([plain_text(html.as_py() or "") for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], texts], ["page_id", "host", "path", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return map_batches(pages.select("page_id", *url_levels(), "html"), step, f"page_id {id_type}, host string, path string, text string")


def score_quality(
    df: DataFrame, labels: DataFrame, levels: list[str], ids: Sequence[str] = ("doc_id",), training: DataFrame | None = None
) -> DataFrame:
    """Probability that each document is good, from its text and its site.

    ``df`` has the ``ids``, ``text`` and the ``levels``; ``labels`` has ``doc_id`` and ``good`` (boolean, null: unknown) for rows of
    ``training`` (``df`` by default). One row per input row: the ids, the levels, ``chance`` (text alone), ``prior`` (site alone), ``quality`` (both)
    and ``kept`` (``quality`` is one half or more). Texts that are null or empty are judged as texts without words.
    """
    known = labels.select("doc_id", F.when(F.col("good"), "good").when(~F.col("good"), "bad").alias("class"))
    model = fit(df if training is None else training, known, otherwise="good")
    good = F.col("posterior")[model.classes.index("good")] if "good" in model.classes else F.lit(0.0)
    judged = classify(df.select(*ids, *levels, "text"), model)
    scored = written(judged.select(*ids, *levels, good.alias("chance")), "quality-evidence")
    # The classifier learns from equally many good and bad texts, so its log-odds are pure evidence.
    quality = 1 / (1 + F.exp(-(_log_odds(F.col("chance")) + _log_odds(F.col("prior")))))
    return (
        site_posteriors(scored, levels)
        .withColumn("quality", quality)
        .select(*ids, *levels, "chance", "prior", "quality", (F.col("quality") >= LEAST_QUALITY).alias("kept"))
    )


def document_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document and every web page.

    Good documents are those labelled of high quality and not toxic; what is learned from them judges pages too. A page's
    site is the host and first path segment of its address. Documents have no address: their source is the host and their
    language the path. One row per document (``doc_id``) or page (``page_id``), the other id null.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    )
    docs = documents(spark, data_dir)
    placed = docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), "text")
    pages = page_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
    rows = placed.unionByName(pages, allowMissingColumns=True)
    return score_quality(rows, labels, ["host", "path"], ids=["doc_id", "page_id"], training=docs)
