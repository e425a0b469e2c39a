"""Find personal data: known formats first, then identifiers that appear in the same contexts.

Four formats (mail and network addresses, payment cards, phone numbers) are found by pattern and
check. They seed a search for identifiers in other formats: the words around the seeds become
context patterns, each pattern is scored by how many of the things that it surrounds are already
known, and what only trusted patterns surround becomes known in turn. This repeats over the table of patterns
and things, which Spark holds and aggregates, until a round finds nothing new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import matches, table
from fleetlens.session import checkpoint_dir

# Each pattern starts where the last match ended or where no character of its first part stands
# before, and never gives characters back, so that long runs take one pass. This changes no match.
_MAIL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A thing that may be an identifier: a word with a digit or an at sign.
THING = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
#: A trusted context surrounds at least this many different known things, and this share of known ones.
MIN_KNOWN = 5
MIN_SHARE = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(F.lit("0"), part)).between(0, 3) & (F.coalesce(part.try_cast("bigint"), F.lit(256)) <= 255))
    if kind == "card":
        size = F.length(_digits(value))
        return F.when(size.between(13, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def known_spans(text: Column) -> Column:
    """Array of (kind, start, end) of the four known formats, by kind and start; offsets in code points, end exclusive."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")

    def spans(kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    # Most texts lack the characters that a format needs.
    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    return F.concat(*[F.when(needs.get(kind, text.rlike("[0-9]")), spans(kind)).otherwise(none) for kind in PATTERNS])


def _things(texts: DataFrame) -> DataFrame:
    """Each thing of each text with its place, its context (the word before and the one after) and its kind if known."""
    last = F.regexp_extract("m.before", r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1)
    following = F.regexp_extract("m.after", r"^[\x20\x09-\x0D]*([^\x20\x09-\x0D]+)", 1)
    lead = F.length(F.regexp_extract("m.value", r"^[\"'(\[<{,;:]*", 0))
    tail = F.length(F.regexp_extract("m.value", r"[^\p{L}\p{N}]*$", 0))
    start, end = F.col("m.start") + lead, F.col("m.end") - tail
    rows = texts.where(F.col("text").rlike("[0-9@]")).select("row", "spans", F.explode(matches(F.col("text"), THING)).alias("m"))
    placed = rows.select("row", "spans", start.alias("start"), end.alias("end"), F.lower("m.value").alias("thing"), F.lower(last).alias("left"), F.lower(following).alias("right")).where("start < end")
    overlaps = F.filter("spans", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    return placed.withColumn("kind", F.get(overlaps, F.lit(0))["kind"]).drop("spans")


def _contexts() -> Column:
    """A thing's patterns: the word before, the word after, and both."""
    left, right = F.concat(F.lit("<"), "left"), F.concat(F.lit(">"), "right")
    return F.explode(F.array(left, right, F.concat_ws(" ", left, right)))


def discover(things: DataFrame) -> DataFrame:
    """Trusted contexts (pattern, kind), learnt from rows (thing, left, right, kind) where kind is null if unknown."""
    pairs = things.select("thing", "kind", _contexts().alias("pattern")).where("length(pattern) > 1").groupBy("pattern", "thing").agg(F.max("kind").alias("kind")).checkpoint()
    while True:
        # One row for each pattern and kind; unknown things count against every kind.
        counts = pairs.groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        totals = counts.groupBy("pattern").agg(F.sum("n").alias("total"), F.max_by("kind", F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("kind"), F.max(F.when(F.col("kind").isNotNull(), F.col("n"))).alias("known"))
        trusted = totals.where((F.col("known") >= MIN_KNOWN) & (F.col("known") >= MIN_SHARE * F.col("total"))).select("pattern", F.col("kind").alias("learnt"))
        marked = pairs.join(trusted, "pattern", "left")
        new = marked.where("kind is null and learnt is not null").groupBy("thing").agg(F.min("learnt").alias("learnt")).checkpoint()
        if new.isEmpty():
            return trusted.toDF("pattern", "kind").checkpoint()
        pairs = pairs.join(new, "thing", "left").select("pattern", "thing", F.coalesce("kind", "learnt").alias("kind")).checkpoint()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return (doc_id, known, spans) for each document of (doc_id, text).

    ``known`` holds the spans of the four formats and ``spans`` these and the discovered ones, each
    as an array of (kind, start, end) by kind (email, ip, card, phone) and start. A discovered span
    never overlaps a known one. A null text counts as empty; repeated rows stay repeated; other
    columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    # Equal texts have equal spans, so a text's hash and length name it.
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", text.alias("text")).withColumn("spans", known_spans(F.col("text"))).withColumn("row", F.struct(F.xxhash64("text").alias("hash"), F.length("text").alias("size")))
    things = _things(base).distinct().checkpoint()
    trusted = discover(things)
    unknown = things.where("kind is null").select("row", "start", "end", _contexts().alias("pattern"))
    added = unknown.join(trusted, "pattern").groupBy("row", "start", "end").agg(F.min("kind").alias("kind"))
    added = added.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    rank = lambda s: F.array_position(F.array(*map(F.lit, PATTERNS)), s["kind"])
    ordered = F.transform(F.sort_array(F.transform(F.concat("spans", "added"), lambda s: F.struct(rank(s), s["start"], s["end"], s["kind"].alias("kind")))), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    joined = base.select("doc_id", "row", "spans").join(added, "row", "left")
    return joined.select("doc_id", F.col("spans").alias("known"), F.when(F.col("added").isNull(), F.col("spans")).otherwise(ordered).alias("spans"))


def _shown(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by known format, and all spans."""
    found = find_personal_data(table(spark, sf_dir, "documents"))
    of_kind = lambda kind: F.filter("known", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_shown("known"), 256).alias("base_sha256"), _shown("spans").alias("spans"))
