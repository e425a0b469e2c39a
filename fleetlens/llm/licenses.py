"""Find licence notices in texts and name their family.

A logistic regression over the one- and two-word phrases of a paragraph proposes families. Its cut-off
for "no licence" is set on held-out paragraphs of the corpus, and a proposal counts only if the
paragraph also shares most of its phrases with a standard notice of that family.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import let, table

# Opening sentences of the standard notices, by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Released under the MIT License.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the BSD 3-Clause License.",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU General Public License, version 3.",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU Affero General Public License, version 3.",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License, version 2.0."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."],
    "cc-by-nd": ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "Licensed under CC BY-ND 4.0."],
    "cc-by-nc-sa": ["This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "Licensed under CC BY-NC-SA 4.0."],
    "cc-by-nc-nd": ["This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.", "Licensed under CC BY-NC-ND 4.0."],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.", "Released under CC0 1.0."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "Released under the ISC License."],
    "unlicense": ["This is free and unencumbered software released into the public domain.", "Released under the Unlicense."],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "Licensed under the Eclipse Public License, version 2.0."],
    "boost": ["Distributed under the Boost Software License, Version 1.0."],
    "zlib": ["This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.", "Released under the zlib License."],
    "reserved": ["Copyright by the authors. All rights reserved.", "All rights reserved."],
}
# Identifiers of the families in SPDX-License-Identifier lines.
IDENTIFIERS = {
    "apache": ["Apache-2.0"], "mit": ["MIT"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "gpl": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "lgpl": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"], "agpl": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "mpl": ["MPL-2.0"], "cc-by": ["CC-BY-4.0"], "cc-by-sa": ["CC-BY-SA-4.0"], "cc-by-nc": ["CC-BY-NC-4.0"], "cc-by-nd": ["CC-BY-ND-4.0"], "cc-by-nc-sa": ["CC-BY-NC-SA-4.0"],
    "cc-by-nc-nd": ["CC-BY-NC-ND-4.0"], "cc0": ["CC0-1.0"], "isc": ["ISC"], "unlicense": ["Unlicense"], "epl": ["EPL-2.0"], "boost": ["BSL-1.0"], "zlib": ["Zlib"],
}
FAMILIES = list(NOTICES)
#: Words of a window and step between windows in paragraphs that are longer.
WINDOW, STEP = 64, 32
#: Ordinary windows that the classifier is fitted on at most.
TRAIN_ROWS = 2_000
COPIES = 30
#: Share of a notice's two-word phrases that a window must have.
MIN_SHARED = 0.6


def _tokens(text: Column) -> Column:
    # Two hyphens are a comment mark.
    return F.array_remove(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}-]+"), ""), "--")


def _phrases(tokens: Column) -> Column:
    """One- and two-word phrases."""
    return F.concat(tokens, _pairs(tokens))


def _pairs(tokens: Column) -> Column:
    return F.filter(F.transform(tokens, lambda t, i: F.concat_ws(" ", t, F.get(tokens, i + 1))), lambda p: p.contains(" "))


def windows(docs: DataFrame) -> DataFrame:
    """Windows (doc_id, line, first_word, tokens) of all lines; line and word numbers start at 0."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text")).select("doc_id", "line", _tokens(F.col("text")).alias("tokens"))
    size = F.size("tokens")
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), size - WINDOW + STEP - 1), F.lit(STEP))
    return lines.where(size > 0).select("doc_id", "line", F.explode(starts).alias("first_word"), "tokens").withColumn("tokens", F.slice("tokens", F.col("first_word") + 1, WINDOW))


def wrapped_windows(docs: DataFrame, known: list[str]) -> DataFrame:
    """Windows (doc_id, line, first_word, tokens, crossing) that run over the end of a line within a paragraph.

    Only line ends inside one of the ``known`` two-word phrases count; ``crossing`` is that phrase. Lines
    without words, also if they have a comment mark, end a paragraph.
    """

    def window(lines: Column, i: Column) -> Column:
        left, following = F.get(lines, i), F.slice(lines, i + 2, STEP)
        blank = F.array_position(F.transform(following, F.size), 0).cast("int")
        following = F.flatten(F.slice(following, F.lit(1), F.when(blank > 0, blank - 1).otherwise(STEP)))
        start = F.greatest(F.lit(0), F.size(left) - STEP)
        tokens = F.slice(F.concat(F.slice(left, start + 1, F.lit(STEP)), following), 1, WINDOW)
        return F.struct(i.alias("line"), start.alias("first_word"), tokens.alias("tokens"), crossing(lines, i).alias("crossing"))

    crossing = lambda lines, i: F.concat(F.try_element_at(F.get(lines, i), F.lit(-1)), F.lit(" "), F.get(F.get(lines, i + 1), F.lit(0)))
    ends = lambda lines: F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.coalesce(crossing(lines, i).isin(known), F.lit(False)))
    found = let(F.transform(F.split("text", "\n"), _tokens), lambda lines: F.transform(ends(lines), lambda i: window(lines, i)))
    return docs.where(F.contains("text", F.lit("\n"))).select("doc_id", F.inline(found))


def _notices(spark: SparkSession) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(float(i)).alias("label"), F.lit(text).alias("text")) for i, f in enumerate(FAMILIES) for text in [*NOTICES[f], *(f"SPDX-License-Identifier: {name}" for name in IDENTIFIERS.get(f, []))]])
    return spark.range(1).select(F.inline(rows)).select("label", _tokens(F.col("text")).alias("tokens"))


class LicenceModel:
    """Phrase counts, the regression on them and its cut-off."""

    def __init__(self, counts: CountVectorizerModel, regression: LogisticRegressionModel, cut: float = 0.5):
        self.counts, self.regression, self.cut = counts, regression, cut

    def judge(self, rows: DataFrame) -> DataFrame:
        """Add ``scores`` to rows with ``tokens``: for each family, its probability if the choice is between it and no licence."""
        found = self.regression.transform(self.counts.transform(rows.withColumn("phrases", let(F.col("tokens"), _phrases))))
        scores = let(vector_to_array("probability"), lambda c: F.transform(F.slice(c, 1, len(FAMILIES)), lambda p: p / (p + F.get(c, F.lit(len(FAMILIES))))))
        return found.select(*rows.columns, scores.alias("scores"))


def train(rows: DataFrame, max_rows: int = TRAIN_ROWS) -> LicenceModel:
    """Fit the classifier from the notices and from at most ``max_rows`` ordinary windows (tokens).

    Notices are varied by leaving out words and by adding other ones; their words in another order are
    no notice. Every fourth row is held out to set the cut-off, which at most one in a thousand of the
    held-out windows without a notice passes.
    """
    spark = rows.sparkSession
    notices = _notices(spark)
    phrases = [r[0] for r in notices.select(F.explode(let(F.col("tokens"), _phrases)).alias("p")).distinct().orderBy("p").collect()]
    counts = CountVectorizerModel.from_vocabulary(phrases, inputCol="phrases", outputCol="features")
    licence_words = F.array(*map(F.lit, ["licensed", "license", "licence", "copyright", "redistribute", "redistribution"]))
    ordinary = rows.select("tokens").sample(0.2, seed=3).where(~F.arrays_overlap("tokens", licence_words)).limit(max_rows).withColumn("label", F.lit(float(len(FAMILIES))))
    copies = notices.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    left = F.filter("tokens", lambda t: (F.col("copy") == 0) | (F.pmod(F.xxhash64(t, "copy"), F.lit(12)) > 0))
    around = F.transform(F.sequence(F.lit(0), F.col("copy") % 5), lambda i: F.left(F.sha1(F.concat(i.cast("string"), F.col("copy").cast("string")).cast("binary")), F.lit(6)))
    made = copies.select(F.concat(around, left).alias("tokens"), "label")
    # Near misses use the words of a notice in another order, as texts about licences do.
    mixed = F.transform(F.array_sort(F.transform("tokens", lambda t: F.struct(F.xxhash64(t, "copy"), t.alias("t")))), lambda s: s["t"])
    alike = F.size(F.array_intersect(_pairs(F.col("mixed")), _pairs(F.col("tokens")))) / F.size(_pairs(F.col("tokens")))
    near = copies.where("copy < 8").withColumn("mixed", mixed).where(alike < MIN_SHARED / 2).select(F.concat(around, "mixed").alias("tokens"), F.lit(float(len(FAMILIES))).alias("label"))
    # A few windows without any known phrase, so that the last class exists in an empty corpus too.
    blank = spark.range(8).select(F.array(F.concat(F.lit("word"), F.col("id").cast("string"))).alias("tokens"), F.lit(float(len(FAMILIES))).alias("label"))
    labelled = made.unionByName(ordinary).unionByName(near).unionByName(blank).withColumn("held", F.pmod(F.xxhash64("tokens"), F.lit(4)) == 0).cache()
    features = counts.transform(labelled.withColumn("phrases", let(F.col("tokens"), _phrases)))
    regression = LogisticRegression(maxIter=40, regParam=0.002, elasticNetParam=0.5, family="multinomial").fit(features.where("not held or label < 1"))
    model = LicenceModel(counts, regression)
    passed = model.judge(labelled.where(F.col("held") & (F.col("label") == len(FAMILIES)))).agg(F.percentile(F.array_max("scores"), F.lit(0.999))).first()[0]
    model.cut = max(0.3, min(passed or 0.0, 0.9))
    labelled.unpersist()
    return model


def _confirmed(pairs: Column, scores: Column, cut: float, notices: Column) -> Column:
    """Families (family, shared, score, has) above the cut-off whose notice is there.

    A family is left out if another one's notice fits better and explains most of the phrases: a
    licence's notice often has most phrases of its relatives' notices.
    """
    compared = F.transform(notices, lambda n: F.struct(n["family"].alias("family"), F.size(n["pairs"]).alias("size"), F.array_intersect(n["pairs"], pairs).alias("has")))
    compared = F.transform(compared, lambda n: F.struct(n["family"].alias("family"), (F.size(n["has"]) / n["size"]).alias("shared"), F.get(scores, n["family"]).alias("score"), n["has"].alias("has"), n["size"].alias("size")))
    fits = lambda o, c: (o["shared"] > c["shared"]) | ((o["shared"] == c["shared"]) & (c["shared"] < 1) & (o["family"] < c["family"]))
    beaten = lambda c, known: F.exists(known, lambda o: (o["family"] != c["family"]) & fits(o, c) & (F.size(F.array_except(c["has"], o["has"])) < c["size"] / 2))
    return let(F.filter(compared, lambda n: n["shared"] >= MIN_SHARED), lambda known: F.filter(known, lambda c: (c["score"] > cut) & ~beaten(c, known)))


def scan(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """Licence notices: rows (doc_id, line, first_word, family, score, shared).

    ``shared`` is the share of the nearest notice's two-word phrases that the window has. A notice that is
    wrapped over several lines is reported once, at the line where it starts. Lines longer
    than a window are read in overlapping windows, and a notice in two of them is reported once, with its best
    window. Null texts have no notices; repeated rows count once; other columns are ignored.
    """
    rows = windows(docs)
    model = model or train(rows)
    known = _notices(docs.sparkSession).select("label", let(F.col("tokens"), _pairs).alias("pairs")).collect()
    wrapped = wrapped_windows(docs, sorted({p for r in known for p in r["pairs"]}))
    rows = rows.withColumn("crossing", F.lit(None).cast("string")).unionByName(wrapped)
    found = model.judge(rows).where(F.array_max("scores") > model.cut)
    notices = F.array(*[F.struct(F.lit(int(r["label"])).alias("family"), F.array(*map(F.lit, dict.fromkeys(r["pairs"]))).alias("pairs")) for r in known])
    confirmed = let(let(F.col("tokens"), _pairs), lambda pairs: _confirmed(pairs, F.col("scores"), model.cut, notices))
    found = found.withColumn("notice", F.explode(confirmed)).select("doc_id", "line", "first_word", "crossing", "notice.*")
    found = found.where(F.col("crossing").isNull() | F.array_contains("has", F.col("crossing")))
    best = found.groupBy("doc_id", "line", "family", F.floor(F.col("first_word") / WINDOW).alias("place")).agg(
        F.max(F.struct("shared", "score", "first_word")).alias("best"), F.max(F.col("crossing").isNotNull()).alias("wrapped"))
    # The later lines of a wrapped notice can look like one themselves.
    before = F.max(F.when(F.col("wrapped"), F.col("line"))).over(Window.partitionBy("doc_id", "family").orderBy("line").rangeBetween(-1, -1))
    best = best.withColumn("before", before).where(F.col("before").isNull())
    name = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("family") + 1)
    return best.select("doc_id", "line", "best.first_word", name.alias("family"), "best.score", "best.shared")


def run_licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(table(spark, sf_dir, "documents"))
