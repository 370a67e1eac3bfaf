"""Quality rules kept as a ledger: measure once, store one failure bit per rule, decide later.

``rule_ledger`` reads each text once and writes down its measurements and a bitmask of failed rules.
Policies are versioned sets of rules; applying another version, or asking what each rule costs,
reads only the bitmask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.work import documents

# Name of each rule and when it fails; a rule's place in the list is its bit, so only append.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 5 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
# Rules that each version of the policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def policy_mask(version: str) -> int:
    """The bits of the rules that a policy version applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def _repeated_words(words: Column, windows: Column, high: Column) -> Column:
    """Words inside a three-word window that occurs twice or more.

    ``windows`` holds one number per window: its hash in the ``high`` bits and its position below.
    Sorted, windows of equal hash become neighbours; those few are then compared word by word.
    """

    def position(x: Column) -> Column:
        return x.bitwiseAND(F.bitwise_not(high))

    def same(x: Column, y: Column) -> Column:
        return (
            (F.get(words, position(x)) == F.get(words, position(y)))
            & (F.get(words, position(x) + 1) == F.get(words, position(y) + 1))
            & (F.get(words, position(x) + 2) == F.get(words, position(y) + 2))
        )

    def covered(ordered: Column) -> Column:
        later = F.filter(
            F.sequence(F.lit(1), F.greatest(F.size(ordered) - 1, F.lit(1))),
            lambda i: F.get(ordered, i).bitwiseXOR(F.get(ordered, i - 1)).bitwiseAND(high) == 0,
        )
        pairs = F.transform(later, lambda i: F.struct(F.get(ordered, i - 1).alias("x"), F.get(ordered, i).alias("y")))
        repeats = F.flatten(
            F.transform(F.filter(pairs, lambda p: same(p.x, p.y)), lambda p: F.array(position(p.x), position(p.y)))
        )
        return F.aggregate(
            F.sort_array(repeats),
            F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("end")),
            lambda s, at: F.struct(
                (s.covered + F.greatest(at + 3 - F.greatest(s.end, at), F.lit(0))).alias("covered"), (at + 3).alias("end")
            ),
            lambda s: s.covered,
        )

    return F.element_at(F.transform(F.array(F.sort_array(windows)), covered), 1)


def rule_ledger(df: DataFrame, text_column: str = "text") -> DataFrame:
    """Add measurements and ``failed_rules`` (one bit per rule of ``RULES``) to every row.

    Words are runs of characters other than ASCII white space. ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols`` (``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those
    equal to an earlier one) and ``n_repeat_words`` are longs. A null text measures like an empty one:
    all zeros, failing ``few_words``. Rows are independent, so repeated rows repeat their result.
    Input columns with a name of a measurement are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    measured = (
        df.withColumn("_words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("_high", F.expr("-shiftleft(1L, length(bin(size(_words))))"))
        .withColumn(
            "_windows",
            F.transform(
                F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
                lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))
                .bitwiseAND(F.col("_high"))
                .bitwiseOR(i.cast("long")),
            ),
        )
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words(F.col("_words"), F.col("_windows"), F.col("_high")),
            }
        )
        .drop("_words", "_lines", "_high", "_windows")
    )
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0) for bit, fails in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", sum(bits[1:], bits[0]).cast("long"))


def passes(version: str) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))) == 0


def rule_ablation(ledger: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy costs, from the ledger's bitmasks alone.

    One row per rule: ``failed`` rows, and ``regained`` rows that would pass if only this rule were
    dropped. Rows are first counted per bitmask, of which there are at most 2 to the number of rules.
    """
    names = list(RULES)
    relevant = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version)))
    rules = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[version]]
    )
    return (
        ledger.groupBy(relevant.alias("mask"))
        .agg(F.count("*").alias("n"))
        .select("mask", "n", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("regained"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements and verdict for every document.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word phrases.
    ``kept``: the current policy ("v1") passes too. ``failed_rules`` holds the bits.
    """
    return rule_ledger(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes("v1")).alias("kept"),
        "failed_rules",
    )
