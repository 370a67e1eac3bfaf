"""Language identification by logistic regression on TF-IDF weights of character n-grams.

Grams of one to four letters are hashed into a fixed number of buckets. Document frequencies come from
all labelled documents; the classifier itself is trained on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.ftrl import Classifier, Example, train
from curbside.llm.work import balanced_sample, documents, map_batches

BUCKETS = 1 << 16
LONGEST_GRAM = 4
# At most about this many labelled documents train the classifier, spread evenly over the languages.
TRAINING_ROWS = 6_000
# Characters of a text that are turned into arrays at a time.
PIECE = 1 << 20
UNKNOWN = "und"

_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter (built once per process)."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def _piece_counts(text: str) -> Example | None:
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return None
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    grams, buckets = np.zeros(len(codes) + 1, np.uint32), []
    for n in range(1, LONGEST_GRAM + 1):
        grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1)
        buckets.append((mixed >> np.uint32(16)).astype(np.uint16))
    ordered = np.sort(np.concatenate(buckets), kind="stable")
    ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]), len(ordered) - 1)
    return ordered[ends].astype(np.int64), np.diff(ends, prepend=-1)


def gram_counts(text: str | None) -> Example | None:
    """The buckets that the whole text's grams fall into and how often; None if it has no letter.

    Letters are lower-cased, and everything between two words counts as one space.
    """
    text = text or ""
    found = [_piece_counts(text[start : start + PIECE]) for start in range(0, len(text), PIECE)]
    found = [f for f in found if f is not None]
    if len(found) < 2:
        return found[0] if found else None
    total = np.zeros(BUCKETS, np.int64)
    for bucket, count in found:
        total[bucket] += count
    return np.flatnonzero(total), total[total > 0]


def _weighted(counts: Example, idf: np.ndarray) -> Example:
    """TF-IDF features of unit length."""
    value = (counts[1] * idf[counts[0]]).astype(np.float32)
    return counts[0], value / np.sqrt(value @ value)


@dataclass
class LanguageModel:
    """A trained classifier with the document frequencies it was trained on."""

    classifier: Classifier | None
    idf: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 without letters or without a trained model."""
        counts = gram_counts(text) if self.classifier else None
        if counts is None:
            return UNKNOWN, 0.0
        p = self.classifier.probabilities(_weighted(counts, self.idf))
        return self.classifier.classes[int(p.argmax())], float(p.max())


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, rows = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            counts = gram_counts(text.as_py())
            if counts is not None:
                seen[counts[0]] += 1
                rows += 1
    present = np.flatnonzero(seen)
    yield pa.RecordBatch.from_pydict({"bucket": np.append(present, -1), "n": np.append(seen[present], rows)})


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(lang, gram_counts(text)) for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        found = [(lang, counts) for lang, counts in found if counts is not None]
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array([lang for lang, _ in found], pa.string()),
                "bucket": pa.array([c[0].astype("<u2").tobytes() for _, c in found], pa.binary()),
                "count": pa.array([c[1].astype("<i4").tobytes() for _, c in found], pa.binary()),
            }
        )


def fit(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows without a language teach nothing.

    Without any usable row the model predicts ``und`` for everything.
    """
    labelled = labelled.select("text", "lang").filter(F.col("lang").isNotNull())
    frequency = (
        map_batches(labelled, _document_frequency, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    seen = dict(zip(frequency["bucket"].tolist(), frequency["n"].tolist()))
    n_docs = seen.pop(-1, 0)
    document_frequency = np.zeros(BUCKETS)
    document_frequency[list(seen)] = list(seen.values())
    idf = np.log((1.0 + n_docs) / (1.0 + document_frequency)) + 1.0
    sample = balanced_sample(labelled, "lang", training_rows)
    rows = map_batches(sample, _sparse_counts, "lang string, bucket binary, count binary").toArrow()
    if not rows.num_rows:
        return LanguageModel(None, idf)
    examples = [
        _weighted((np.frombuffer(bucket.as_py(), "<u2"), np.frombuffer(count.as_py(), "<i4")), idf)
        for bucket, count in zip(rows["bucket"], rows["count"])
    ]
    return LanguageModel(train(examples, rows["lang"].to_pylist(), BUCKETS), idf)


def identify(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its calibrated probability) to every row, from ``text`` alone.

    A text that is null or has no letter gets ``und`` with score 0. Input columns with these
    names are replaced.
    """
    df = df.drop("lang_pred", "score")
    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) + ", lang_pred string, score double"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            added = [pa.array([a[0] for a in answers], pa.string()), pa.array([a[1] for a in answers], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "score"])

    return map_batches(df, predict, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the documents that never trains a model."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of the labelled ones.

    One row per document: ``doc_id``, ``held_out`` (it took no part in training), ``lang_pred``, ``score``.
    """
    docs = documents(spark, data_dir)
    model = fit(docs.filter(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents whose language is recognised with at least ``least_score``, columns unchanged."""
    model = fit(docs.filter(~held_out()))
    kept = identify(docs, model).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
    return kept.select(*docs.columns)
