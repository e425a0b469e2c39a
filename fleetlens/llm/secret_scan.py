"""Find credentials in texts: likely strings first, then a random forest that removes false positives.

A candidate is a long run of key characters with a digit, any value assigned to the name of a
credential, or the password in an address such as scheme://user:password@host. The forest judges its length, how often
neighbouring characters change their class, how much of it the corpus's own vocabulary covers,
whether it is part of a path, and the words around it. It is trained from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import fresh, let, matches, table
from fleetlens.session import checkpoint_dir

# Names that credentials are given in code and settings.
CREDENTIAL_NAMES = "api_?key|auth|bearer|credential|key|passwd|password|private|pwd|secret|token"
_ASSIGNED = rf"(?<=[=:>\s\"'])(?<=(?i:{CREDENTIAL_NAMES})[\"']?[ \t]{{0,4}}(?:=>|:=|[=:])[ \t]{{0,4}}"
_IN_ADDRESS = r"(?<=://[^\s:/@]{1,64}:)[^\s/@]+(?=@)"
# A value in quotes ends at the closing one, others at white space, without the punctuation before it.
CANDIDATE = (
    rf"{_IN_ADDRESS}|{_ASSIGNED}\")[^\"\r\n]++(?=\")|{_ASSIGNED}')[^'\r\n]++(?=')|{_ASSIGNED})[^\s\"'=:>]\S*?(?=[\"',;.)\]}}]{{0,3}}(?:\s|$))"
    r"|(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*+[0-9])[A-Za-z0-9+/_.-]{16,}+={0,2}"
)
#: Labelled findings that the forest is fitted on at most.
TRAIN_ROWS = 20_000
#: Words of the vocabulary have this many letters and occurrences at least.
WORD_LETTERS, WORD_COUNT = 2, 3
FEATURES = ["length", "changes", "digits", "known", "is_path", "named", "assigned", "quoted"]
HIDDEN = "[SECRET]"


def vocabulary(docs: DataFrame) -> DataFrame:
    """Lower-case words (word) that occur in the documents several times."""
    found = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word") >= WORD_LETTERS)
    return found.groupBy("word").count().where(F.col("count") >= WORD_COUNT).select("word")


def with_features(findings: DataFrame, known_words: DataFrame) -> DataFrame:
    """Add the forest's features to findings (value, before, after), where before and after are the text around."""
    value = F.coalesce("value", F.lit(""))
    # The class of each character: lower case, upper case, digit, other.
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0"), "[^aA0]", "-")
    changes = F.length(value) - F.length(F.regexp_replace(classes, r"(.)\1+", "$1"))
    near = F.lower(F.right(F.coalesce("before", F.lit("")), F.lit(40)))
    plain = {
        "length": F.length(value),
        "changes": 1 - changes / F.greatest(F.length(value), F.lit(1)),
        "digits": F.regexp_count(value, F.lit("[0-9]")) / F.greatest(F.length(value), F.lit(1)),
        "is_path": value.rlike(r"^[^/]*/[^/]+/|\.[a-z]{2,5}$").cast("int"),
        "named": near.rlike(rf"(?<![a-z])({CREDENTIAL_NAMES})[^a-z]*$|://[^\s:/@]+:$").cast("int"),
        "assigned": near.rlike(r"[=:]>?\s*[\"']?$").cast("int"),
        "quoted": near.rlike("[\"']$").cast("int"),
    }
    # Each distinct run of letters is looked up once.
    runs = findings.select(F.explode(F.array_distinct(F.split(F.lower(value), r"[^\p{L}]+"))).alias("word")).where(F.length("word") >= WORD_LETTERS).distinct()
    known = findings.select("value").distinct().select("value", F.explode(F.split(F.lower(value), r"[^\p{L}]+")).alias("word")).join(runs.join(known_words, "word", "left_semi"), "word")
    known = known.groupBy("value").agg(F.sum(F.length("word")).alias("letters"))
    joined = findings.withColumns(plain).join(known, "value", "left")
    return joined.withColumn("known", F.coalesce(F.col("letters") / F.length("value"), F.lit(0.0))).drop("letters")


def example_findings(spark: SparkSession, known_words: DataFrame, rows: int = 900) -> DataFrame:
    """Labelled findings (value, before, after, label) made by rule, for use where no reviewed findings exist.

    Secrets are random keys in usual encodings and short passwords behind the names of credentials. The
    others are what scanners take for secrets: paths, card and build numbers, host names, hashes of commits and files,
    unique ids, and plain words, calls and identifiers of words of the given vocabulary.
    """
    some = known_words.where("length(word) > 3").orderBy(F.xxhash64("word")).limit(64).agg(F.sort_array(F.collect_list("word")).alias("words"))
    word = lambda k: F.coalesce(F.get("words", F.pmod(F.xxhash64("id", F.lit(k)), F.greatest(F.size("words"), F.lit(1))).cast("int")), F.lit("item"))
    random = F.sha2(F.concat(F.lit("example"), F.col("id").cast("string")), 256)
    name = F.element_at(F.split(F.lit("token|api_key|secret|password|auth_token|private_key"), r"\|"), (F.pmod("id", F.lit(6)) + 1).cast("int"))
    number = F.regexp_replace(random, "[^0-9]", "")
    encoded = F.regexp_replace(F.base64(F.unhex(random)), "=", "")
    letters = F.translate(random, "0123456789", "ghijkmnpqr")
    stem = F.when(F.col("id") % 3 == 0, word(6)).otherwise(F.left(letters, (F.col("id") % 5 + 4).cast("int")))
    assigned = F.concat(name, F.when(F.col("id") % 2 == 0, ' = "').otherwise("="))
    bare = F.concat(F.lit("see "), word(1), F.lit(" "))
    value = lambda v, before, label: F.struct(v.alias("value"), before.alias("before"), F.lit(" and").alias("after"), F.lit(label).alias("label"))
    dashed = F.regexp_replace(F.left(random, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    made = F.array(
        value(F.left(random, F.lit(40)), F.concat(name, F.lit(' = "')), 1.0),
        value(F.left(random, F.lit(32)), F.concat(F.upper(name), F.lit(":")), 1.0),
        value(encoded, F.concat(name, F.lit("=")), 1.0),
        value(F.left(encoded, F.lit(24)), F.concat(F.lit("Bearer "), F.lit("")), 1.0),
        value(F.left(F.concat(number, number), F.lit(16)), bare, 0.0),
        value(F.concat(F.lit("/"), word(2), F.lit("/"), word(3), F.lit("/"), word(4), F.left(number, F.lit(2)), F.lit(".txt")), bare, 0.0),
        value(F.concat(word(2), F.lit("_"), word(3), F.lit("_"), word(4), F.left(number, F.lit(3))), F.concat(name, F.lit(' = "')), 0.0),
        value(F.concat(word(2), F.left(number, F.lit(2)), F.lit("."), word(3), F.lit("."), word(4), F.lit(".com")), bare, 0.0),
        value(F.concat(F.lit("build-"), F.left(number, F.lit(12))), F.concat(word(5), F.lit(" = ")), 0.0),
        value(F.concat(stem, F.left(number, (F.col("id") % 4 + 1).cast("int"))), assigned, 1.0),
        value(F.concat(F.left(encoded, F.lit(5)), F.lit("$"), F.substring(encoded, 6, 4), F.lit("!")), assigned, 1.0),
        value(F.left(letters, (F.col("id") % 25 + 8).cast("int")), F.concat(name, F.lit(' = "')), 1.0),
        value(word(7), F.concat(name, F.lit(": ")), 0.0),
        value(F.concat(word(8), F.lit("_"), word(9)), F.concat(name, F.lit(" = ")), 0.0),
        value(F.concat(word(8), F.lit("."), word(9), F.lit("()")), F.concat(name, F.lit(" = ")), 0.0),
        value(F.concat(stem, F.left(number, F.lit(3))), F.concat(F.lit("db://"), word(3), F.lit(":")), 1.0),
        value(F.left(random, F.lit(40)), F.concat(F.lit("commit "), F.when(F.col("id") % 2 == 0, word(5)).otherwise(""), F.lit(" ")), 0.0),
        value(random, F.concat(word(5), F.when(F.col("id") % 2 == 0, " sha256: ").otherwise("  ")), 0.0),
        value(dashed, F.concat(word(5), F.when(F.col("id") % 2 == 0, ' id="').otherwise(" id ")), 0.0),
    )
    return spark.range(rows // 19 + 1).withColumn("words", some.scalar()).select(F.inline(made))


def train(findings: DataFrame, known_words: DataFrame, max_rows: int = TRAIN_ROWS) -> PipelineModel:
    """Fit the forest on at most ``max_rows`` labelled findings (value, before, after, label 0 or 1)."""
    checkpoint_dir(findings.sparkSession)
    # Fitting reads the rows many times.
    rows = with_features(findings.where("label is not null").limit(max_rows), known_words).checkpoint()
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, labelCol="label", featuresCol="features")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def _text_name(text: Column) -> Column:
    """Names a text by its hash and length, so that no two texts of a very large corpus share a name."""
    return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("size"))


def _judged(docs: DataFrame, findings: DataFrame | None) -> DataFrame:
    """Candidates of all distinct texts (hash, place, start, end, value, score)."""
    text = F.coalesce("text", F.lit(""))
    likely = docs.select(text.alias("text")).where(F.col("text").rlike("[0-9=:]"))
    found = likely.select(_text_name(F.col("text")).alias("hash"), F.posexplode(matches(F.col("text"), CANDIDATE)).alias("place", "m"))
    found = found.select("hash", "place", "m.start", "m.end", "m.value", F.right("m.before", F.lit(60)).alias("before"), F.left("m.after", F.lit(60)).alias("after")).distinct()
    checkpoint_dir(docs.sparkSession)
    found, known_words = found.checkpoint(), vocabulary(docs).checkpoint()
    model = train(findings if findings is not None else example_findings(docs.sparkSession, known_words), known_words)
    return model.transform(with_features(found, known_words)).select("hash", "place", "start", "end", "value", vector_to_array("probability")[1].alias("score"))


def scan(docs: DataFrame, findings: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Secrets of all documents: one row (doc_id, start, end, value, score) each; offsets in code points.

    ``findings`` are labelled ones to train from; by default they are made by rule. Null texts have no
    secrets; repeated rows have theirs repeated; other columns are ignored.
    """
    secrets = _judged(docs, findings).where(F.col("score") >= threshold)
    hashed = docs.select("doc_id", _text_name(F.coalesce("text", F.lit(""))).alias("hash"))
    return hashed.join(secrets, "hash").select("doc_id", "start", "end", "value", "score")


def hide_secrets(docs: DataFrame, findings: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """All documents with their columns; each secret in ``text`` is replaced by [SECRET]. Null texts stay null."""
    mark, places = fresh(docs, "hash", "places")
    secrets = _judged(docs, findings).groupBy("hash").agg(F.sort_array(F.collect_list(F.struct("place", (F.col("score") >= threshold).alias("secret")))).alias("places"), F.max("score").alias("score"))
    secrets = secrets.where(F.col("score") >= threshold).select(F.col("hash").alias(mark), F.col("places.secret").alias(places))
    shown = lambda found: F.concat(F.get(found, F.lit(0))["before"], F.array_join(F.transform(found, lambda m, i: F.concat(F.when(F.get(places, i), HIDDEN).otherwise(m["value"]), m["after"])), ""))
    hidden = F.when(F.col(places).isNull(), F.col("text")).otherwise(let(matches(F.col("text"), CANDIDATE), shown))
    joined = docs.withColumn(mark, _text_name(F.coalesce("text", F.lit("")))).join(secrets, mark, "left")
    return joined.withColumn("text", hidden).select(*docs.columns)


def run_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan(table(spark, sf_dir, "documents"))
