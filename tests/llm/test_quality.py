"""Quality measures against plain Python; verdicts don't depend on the order of the rules."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetlens.llm import quality


def slow(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def texts():
    rng = random.Random(4)
    out = [None, "", " \n\t", "a", "a b", "a b c", "a a a a a", "a b c d a b c", "x\nx\n \n \nx\r\nx", "é b <&> 漢 字", "word " * 3000]
    return out + [" ".join(rng.choices(["a", "b", "c", "dd", "e\n", "#"], k=rng.randrange(120))) for _ in range(150)] + ["\n".join(" ".join(f"w{rng.randrange(900)}" for _ in range(9)) for _ in range(30))]


def test_measures_equal_plain_python(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    got = {r.doc_id: r for r in quality.assess(docs).collect()}
    for i, t, _ in rows:
        n_words, chars, symbols, lines, repeated = slow(t)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n_words, chars, symbols, lines, repeated), t
        assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (r.base_failed and r.kept)
    assert got[len(rows) - 1].kept
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in got.items() if r.kept)
    assert quality.assess(docs.limit(0)).count() == 0


def test_order_of_rules_leaves_verdicts(spark):
    docs = spark.createDataFrame([(t,) for t in texts()], "text string")
    found = quality.measures(F.col("text"))
    one, other = (quality.rejected_by(list(r), found).isNull() for r in (quality.RULES, quality.RULES[::-1]))
    assert docs.where(one != other).count() == 0
