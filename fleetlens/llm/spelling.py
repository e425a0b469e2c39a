"""Group spelling variants: rare words that are one letter away from a much more frequent word.

Every word has a vector: how often it holds each group of letters. One inserted, deleted or replaced
letter raises at most one of these counts by one and lowers at most one by one. The words are kept in
tries over the successive counts. A search walks down depth first and may step aside once upwards and
once downwards; the few words at the leaves it reaches are then compared letter by letter.

The upper levels of the trie are dealt out: words of equal length and equal first counts share a task,
and a word is sent to the places where a near word can be.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir

#: Letters that are counted together, from common ones to rare ones; all others are one more group.
LETTER_GROUPS = ("e", "a", "i", "n", "o", "t", "r", "s", "l", "u", "dc", "mp", "ghb")
#: Words in one trie; larger ones are split.
TRIE_WORDS = 20_000
#: Words of a leaf, and pairs that are compared letter by letter at once.
LEAF_WORDS = 16
PAIRS = 1 << 17
_GROUP_OF = np.full(256, len(LETTER_GROUPS), dtype=np.int8)
for _i, _letters in enumerate(LETTER_GROUPS):
    _GROUP_OF[list(_letters.encode())] = _i


def word_counts(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """How often each word occurs in the texts: (word, n). A word is a run of Latin letters with A-Z lower-cased."""
    run = F.lit(f"[A-Za-zÀ-ÿ]{{{min_letters},}}")
    found = docs.select(F.explode(F.regexp_extract_all("text", run, F.lit(0))).alias("word"))
    words = found.groupBy(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word"))
    return words.agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _as_letters(words: np.ndarray, width: int) -> np.ndarray:
    """One row of bytes for each word; its letters all lie in Latin-1."""
    return np.array([w.encode("latin-1") for w in words], dtype=f"S{width}").view(np.uint8).reshape(len(words), width)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    group = np.where(letters > 0, _GROUP_OF[letters], -1)
    return np.stack([(group == g).sum(1) for g in range(len(LETTER_GROUPS) + 1)], axis=1).astype(np.int32)


def _leaf_pairs(tree: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs (tree, asked) whose counts differ by one up and one down at most; ``tree`` is sorted by its columns."""
    one = np.ones(len(asked), dtype=np.int32)
    stack = [(0, 0, len(tree), np.arange(len(asked)), one, one)]
    while stack:
        level, low, high, who, surplus, deficit = stack.pop()
        if high - low <= LEAF_WORDS or level == tree.shape[1]:
            for row in range(low, high):
                more = tree[row, level:] - asked[who, level:]
                near = who[(np.maximum(more, 0).sum(1) <= surplus) & (np.maximum(-more, 0).sum(1) <= deficit)]
                yield np.full(len(near), row), near
            continue
        firsts = [low, *(np.flatnonzero(np.diff(tree[low:high, level])) + low + 1).tolist(), high]
        for a, b in zip(firsts, firsts[1:]):
            more = tree[a, level] - asked[who, level]
            left, spare = surplus - np.maximum(more, 0), deficit - np.maximum(-more, 0)
            on = np.flatnonzero((left >= 0) & (spare >= 0))
            if len(on):
                stack.append((level + 1, a, b, who[on], left[on], spare[on]))


def _one_edit(long: np.ndarray, short: np.ndarray, inserted: np.ndarray) -> np.ndarray:
    """Whether words differ by exactly one letter: replaced, or one more in ``long`` where ``inserted`` says so."""
    width = long.shape[1]
    differ = long != short
    replaced = differ.sum(1) == 1
    # With one more letter, all letters after the first difference must match one place on.
    first = np.where(differ.any(1), differ.argmax(1), width)
    later = (long[:, 1:] != short[:, :-1])[:, ::-1]
    last = np.where(later.any(1), width - 2 - later.argmax(1), -1)
    return np.where(inserted, last < first, replaced)


class Trie:
    """Words of one length, sorted by their letter counts."""

    def __init__(self, words: pd.DataFrame):
        self.width = len(words["word"].iloc[0])
        letters = _as_letters(words["word"].to_numpy(), self.width)
        counts = _letter_counts(letters)
        order = np.lexsort(counts.T[::-1])
        self.letters, self.counts = letters[order], counts[order]
        self.words, self.n = words["word"].to_numpy()[order], words["n"].to_numpy()[order]

    def near(self, asked: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """For words of this length or one letter less, both directions of each near pair as (word, near_word, near_n).

        Where ``same_place`` is set, pairs count only if the trie's word is the later one, as both words ask.
        """
        words, n, same_place = asked["word"].to_numpy(), asked["n"].to_numpy(), asked["same_place"].to_numpy()
        letters = _as_letters(words, self.width)
        inserted = letters[:, -1] == 0
        held, size = [], 0

        def verified() -> pd.DataFrame:
            a, b = (np.concatenate(x) for x in zip(*held))
            good = _one_edit(self.letters[a], letters[b], inserted[b])
            a, b = a[good], b[good]
            good = ~same_place[b] | (self.words[a] > words[b])
            a, b = a[good], b[good]
            ours, theirs = self.words[a], words[b]
            return pd.DataFrame({"word": np.concatenate([ours, theirs]), "near_word": np.concatenate([theirs, ours]), "near_n": np.concatenate([n[b], self.n[a]])})

        for pair in _leaf_pairs(self.counts, _letter_counts(letters)):
            held.append(pair)
            size += len(pair[0])
            if size > PAIRS:
                yield verified()
                held, size = [], 0
        if size:
            yield verified()


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by place, with the words that are held there before those that ask."""
    place, held, trie = None, [], None
    for rows in batches:
        for here, group in rows.groupby(["length", "key", "part"], sort=False):
            if here != place:
                place, held, trie = here, [], None
            own, asked = group[~group["asks"]], group[group["asks"]]
            if len(own):
                held.append(own)
            if len(asked):
                trie = trie or Trie(pd.concat(held))
                yield from trie.near(asked)


def _level_count(group: str) -> Column:
    return (F.length("word") - F.length(F.translate("word", group, ""))).cast("bigint")


def near_words(words: DataFrame, levels: int | None = None) -> DataFrame:
    """Both directions of every pair of distinct words (word, n) that differ by one letter: (word, near_word, near_n).

    ``levels`` says how many counts decide on a word's task; by default it grows with the vocabulary.
    """
    if levels is None:
        levels = min(5, max(1, round(math.log(words.count() / 500 + 1, 6))))
    steps = [1 << 12 * i for i in range(levels)]
    key = sum((_level_count(g) * s for g, s in zip(LETTER_GROUPS, steps)), F.lit(0).cast("bigint"))
    placed = words.select(F.length("word").alias("length"), key.alias("key"), "word", "n")
    places = placed.groupBy("length", "key").agg(F.ceil(F.count("*") / TRIE_WORDS).cast("int").alias("parts"))
    # A word of equal length lies at a later key or the same one, seen from one of the two; a longer word has one letter more.
    moves = [(0, 0)] + sorted({(0, abs(a - b)) for a in [0, *steps] for b in [0, *steps] if a != b}) + [(1, s) for s in [0, *steps]]
    move = F.inline(F.array(*[F.struct(F.lit(a).alias("longer"), F.lit(b).cast("bigint").alias("on")) for a, b in moves]))
    asked = placed.select("length", "key", "word", "n", move)
    asked = asked.select((F.col("length") + F.col("longer")).alias("length"), (F.col("key") + F.col("on")).alias("key"), "word", "n", ((F.col("longer") == 0) & (F.col("on") == 0)).alias("same_place"))
    asked = asked.join(places, ["length", "key"]).select("length", "key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"), "same_place", "word", "n")
    held = placed.join(places, ["length", "key"]).select("length", "key", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), F.lit(False).alias("asks"), F.lit(False).alias("same_place"), "word", "n")
    together = held.union(asked).repartition("length", "key", "part").sortWithinPartitions("length", "key", "part", "asks")
    return together.mapInPandas(_search, "word string, near_word string, near_n bigint")


def _followed(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the last word that forms lead to. Each round doubles the steps taken."""
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        now = now.checkpoint()
        on = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(on, "root", "left_semi").isEmpty():
            return now
        now = now.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each of the distinct words (word, n).

    ``form`` is the most frequent near word, the first in code-point order of several, if it is at least
    ``ratio`` times as frequent; ``root`` follows forms to the last. Both letters and counts must be as in
    ``word_counts``. An empty table gives an empty result.
    """
    checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = _followed(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``spelling_forms`` of the words in the texts of ``docs``; null texts have none, other columns are ignored."""
    return spelling_forms(word_counts(docs, min_letters, min_count), ratio)
