"""Text quality rules, run as a cascade that stops at the first rule that rejects.

The rules' order is fitted to the corpus: a sample tells how much each rule costs and how many
documents it rejects, and rules with the most rejections per second come first. The order changes
how long the job takes, never its result.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import fresh, let, table, words

SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS = 400


def _repeated_words(found: Column) -> Column:
    """Words that lie in a window of three words found more than once."""
    size = F.size(found)

    def covered(starts: Column) -> Column:
        # Windows overlap: each adds the words up to the start of the next one.
        steps = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeats(windows: Column) -> Column:
        same = lambda i, w: F.coalesce(F.get(windows, i)["hash"] == w["hash"], F.lit(False))
        starts = F.transform(windows, lambda w, i: F.when(same(i - 1, w) | same(i + 1, w), w["start"]))
        return let(F.sort_array(F.array_compact(starts)), covered)

    def hashes(found: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), size - 3), lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))

    def count(hashed: Column) -> Column:
        windows = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(hashed)) == F.size(hashed), 0).otherwise(let(windows, repeats))

    return F.when(size < 3, 0).otherwise(let(hashes(found), count))


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measures(text: Column) -> dict[str, Column]:
    """What the rules look at, by name; each is a whole number, 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    return {
        "n_words": F.size(words(text)).cast("bigint"),
        "word_chars": F.length(F.array_join(words(text), "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": _repeated_lines(text).cast("bigint"),
        "n_repeat_words": let(words(text), _repeated_words).cast("bigint"),
    }


@dataclass(frozen=True)
class Rule:
    """A named rule; ``rejects`` gets the measures by name."""

    name: str
    rejects: Callable[[dict[str, Column]], Column]


BASE_RULES = (
    Rule("few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_words", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("word_length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"])),
    Rule("repeated_lines", lambda m: 10 * m["n_dup_lines"] > m["n_words"]),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejections per second on at most ``sample_rows`` documents, highest first."""
    sample = docs.select("text").sample(0.2, seed=1).limit(sample_rows).cache()
    sample.count()
    gain = {}
    for rule in rules:
        rejected = sample.agg(F.count_if(rule.rejects(measures(F.col("text")))))
        rejected.first()
        began = time.perf_counter()
        gain[rule.name] = rejected.first()[0] / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda r: -gain[r.name])


def rejected_by(rules: list[Rule], found: dict[str, Column]) -> Column:
    """Name of the first rule that rejects, or null; later rules aren't computed."""
    chain = F
    for rule in rules:
        chain = chain.when(rule.rejects(found), rule.name)
    return chain.otherwise(None) if rules else F.lit(None).cast("string")


def keep_good(docs: DataFrame) -> DataFrame:
    """Documents that no rule rejects, with all their columns; null texts have no words and go."""
    (mark,) = fresh(docs, "rejected_by")
    marked = docs.withColumn(mark, rejected_by(order_rules(docs), measures(F.col("text"))))
    return marked.where(F.col(mark).isNull()).select(*docs.columns)


def assess(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document of (doc_id, text).

    ``base_failed`` tells whether one of the two base rules rejects, ``kept`` whether none of all
    rules does, and ``rejected_by`` names the first that does in the order of ``RULES``. A null text has no words and is
    rejected. Repeated rows stay repeated, an empty table gives an empty result, and other columns are ignored.
    """
    found = docs.select("doc_id", *[c.alias(name) for name, c in measures(F.col("text")).items()])
    columns = {name: F.col(name) for name in found.columns[1:]}
    base_failed = BASE_RULES[0].rejects(columns) | BASE_RULES[1].rejects(columns)
    # The cascade's order follows measured times, so the name must not depend on it.
    reason = F.when(rejected_by(order_rules(docs), columns).isNotNull(), rejected_by(list(RULES), columns))
    return found.withColumns({"base_failed": base_failed, "rejected_by": reason}).withColumn("kept", F.col("rejected_by").isNull())


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    return assess(table(spark, sf_dir, "documents"))
