"""From raw documents to token ids: the corpus operators one after another.

Each stage takes the documents that the one before it left and returns documents again; the last
returns their tokens. ``run`` writes every result to the shared work folder before it goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.llm import bpe, language_id, mixing, repeated_text, simhash
from curbside.llm.work import documents, written


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal SimHash fingerprints."""
    return simhash.one_per_group(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur elsewhere."""
    return repeated_text.cut_repeats(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents and thin out poor ones to the wanted share of tokens."""
    return mixing.keep_mixed(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; the text is left out, since the ids decode to it."""
    return bpe.encode(docs, bpe.BpeCodec.load(bpe.vocabulary_path())).drop("text")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_text),
    ("source mixing", mix_domains),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus")
    return docs
