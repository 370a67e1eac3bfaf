"""A text classifier learned from a labelled table: which words occur, and the shape of the text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.ftrl import softmax, train
from curbside.llm.work import balanced_sample, map_batches

# At most about this many labelled documents train a classifier, spread evenly over the classes.
TRAINING_ROWS = 6_000
# Labelled documents of the sample in which a word must occur to count.
LEAST_DOCUMENTS = 3
_WORD = re.compile(r"\w+")


def text_features(text: str | None) -> tuple[set[str], int]:
    """The lower-cased words of the whole text with marks for its shape, and its number of words.

    Marks start with a tab, so no word equals one: the length, the share of different words and the
    share of symbols, in steps.
    """
    text = text or ""
    words = _WORD.findall(text.lower())
    found, n = set(words), len(words)
    symbols = sum(map(text.count, "#*$%&|<>"))
    marks = (
        f"\tlength {n.bit_length()}",
        f"\tdifferent {min(n.bit_length(), 8)} {10 * len(found) // max(n, 1)}",
        f"\tsymbols {min(10, 20 * symbols // max(n, 1))}",
        "\tany",
    )
    found.update(marks)
    return found, n


@dataclass
class TextClassifier:
    """Class scores of the features that matter: ``places`` names each one's row in ``weights``."""

    classes: list[str]
    places: dict[str, int]
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def constant(cls, name: str) -> TextClassifier:
        """A classifier that knows one class only."""
        return cls([name], {}, np.zeros((0, 1)))

    def predict(self, text: str | None) -> tuple[np.ndarray, int]:
        """Probability of every class and the number of words."""
        features, n_words = text_features(text)
        rows = sorted(map(self.places.__getitem__, self.places.keys() & features))
        return softmax(self.weights[rows].sum(0) / self.temperature), n_words


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [sorted(text_features(text.as_py())[0]) for text in batch.column("text")]
        columns = [batch.column("doc_id"), batch.column("class"), pa.array(features, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "class", "features"])


def fit(docs: DataFrame, labels: DataFrame, otherwise: str, training_rows: int = TRAINING_ROWS) -> TextClassifier:
    """Learn to predict the ``class`` (string) that ``labels`` gives a ``doc_id`` from the ``text`` in ``docs``.

    Rows without a class teach nothing; if there is no other, every text is predicted to be of class
    ``otherwise``. The labels are sampled before the join, so that the texts need not be shuffled. An id that
    several documents share teaches once.
    """
    labelled = labels.select("doc_id", "class").filter(F.col("class").isNotNull())
    # The limit only binds if the classes are many; it bounds what is broadcast.
    chosen = balanced_sample(labelled, "class", training_rows).limit(2 * training_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    table = map_batches(sample, _features, f"doc_id {id_type}, class string, features array<string>").toArrow().sort_by("doc_id")
    labels, rows = table["class"].to_pylist(), table["features"].to_pylist()
    if not rows:
        return TextClassifier.constant(otherwise)
    seen = Counter(feature for row in rows for feature in row)
    words = sorted(w for w, n in seen.items() if n >= min(LEAST_DOCUMENTS, len(rows)))
    place = {w: i for i, w in enumerate(words)}
    examples = []
    for row in rows:
        index = np.array([place[w] for w in row if w in place], np.int64)
        examples.append((index, np.ones(len(index))))
    model = train(examples, labels, len(words), epochs=6, rate=0.1, l1=0.5, l2=0.1)
    useful = np.flatnonzero(model.weights.any(1))
    return TextClassifier(
        model.classes, {words[i]: k for k, i in enumerate(useful)}, model.weights[useful].astype(np.float64), model.temperature
    )


def classify(df: DataFrame, model: TextClassifier) -> DataFrame:
    """Replace ``text`` with ``posterior`` (one probability per class, in order) and ``n_words``."""
    others = [f for f in df.schema if f.name not in ("text", "posterior", "n_words")]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            added = [pa.array([a[0] for a in answers], pa.list_(pa.float64())), pa.array([a[1] for a in answers], pa.int64())]
            names = [f.name for f in others]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *added], [*names, "posterior", "n_words"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return map_batches(df.select(*[f"`{f.name}`" for f in others], "text"), step, f"{schema}, posterior array<double>, n_words long")
