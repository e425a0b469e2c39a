"""Main text of hand-made pages, minimum cuts against all labellings, and licence notices."""

import itertools
import random

from fleetlens.llm import html_text, licenses

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><!-- x --><div class="ad">Buy now.</div>
<article><h1>A &amp; B</h1><p>First   <b>bold</b>
line&nbsp;here.<br><p>Short.<ul><li>One</li><li>Two &lt;3</li></ul><table><tr><td>1<td>2</table><form><p>Your mail</p></form></article>
<aside>More stories</aside><section id="comments"><p>Great article, thanks a lot for writing it.</p></section>
<footer>&copy; site</footer></body></html>"""


def test_main_text(spark):
    want = "A & B\nFirst bold line here.\nShort.\nOne\nTwo <3\n1\n2"
    plain = "<div><p>" + "A long paragraph of ordinary text. " * 9 + "</p><p>An end.</p></div>"
    pages = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", plain), (4, "u", "<p>cut &am"), (5, "u", "<nav><a>x</a></nav>"), (6, "u", "<div>" * 3000 + "<article><p>Deep text.")]
    df = spark.createDataFrame([(*p, "t") for p in pages], "page_id bigint, url string, html string, text string")
    got = [(r.page_id, r.text) for r in html_text.extract(df).collect()]
    assert got[:4] == [(1, want), (1, want), (2, ""), (3, "")]
    assert got[4] == (None, ("A long paragraph of ordinary text. " * 9).strip() + "\nAn end.")
    assert got[6:] == [(5, ""), (6, "Deep text.")]
    assert html_text.extract(df.limit(0)).count() == 0


def test_trained_on_known_pages(spark):
    weights = html_text.train(html_text.example_pages(spark))
    held_out = [html_text.example_page(i) for i in range(5000, 5200)]
    assert sum(html_text.main_text(html, weights) == text for html, text in held_out) >= 190
    # Reviewed pages decide: here the text in the footer is the main one.
    odd = [(f"<p>Plain words {i}.</p><footer>Wanted words {i}.</footer>", f"Wanted words {i}.") for i in range(20)]
    odd += [(None, None), ("", "")]
    examples = spark.createDataFrame(odd, "html string, text string")
    page = spark.createDataFrame([(1, "u", odd[0][0])], "page_id bigint, url string, html string")
    assert html_text.extract(page, examples).first().text == "Wanted words 0."


def test_links_and_names_inside_an_article_cost_no_text(spark):
    weights = html_text.train(html_text.example_pages(spark))
    menu, end = '<nav><a href="/">Home</a></nav>', '<footer class="siteFooter">Site</footer>'
    cases = {
        '<main><h1>T</h1><p>Some words of text here.</p><p><a href="/x">The full report of the inquiry</a></p><p>More.</p></main>': "T\nSome words of text here.\nThe full report of the inquiry\nMore.",
        '<main><p>Sources are these.</p><ul><li><a href="/a">First source</a></li><li><a href="/b">Second source</a></li></ul></main>': "Sources are these.\nFirst source\nSecond source",
        '<article><p>We present a method.</p><section class="related-work"><h2>Related work</h2><p>Others did it before.</p></section></article>': "We present a method.\nRelated work\nOthers did it before.",
        '<article><p>They said:</p><blockquote class="social">We are all in this together.</blockquote></article>': "They said:\nWe are all in this together.",
        '<article><div class="entry-header"><h1>Title</h1></div><p>A text of some words.</p><div class="related-posts"><a href="/y">Other story</a></div><div class="shareButtons">Share this.</div></article>': "Title\nA text of some words.",
        '<div class="page has-sidebar"><article><p>A text of some words.</p></article><div class="sidebar"><p>Most read of the week.</p></div></div>': "A text of some words.",
    }
    for html, text in cases.items():
        assert html_text.main_text(f"<body>{menu}{html}{end}</body>", weights) == text


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(8)
    for _ in range(60):
        n = rng.randrange(1, 8)
        gains = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), rng.uniform(0, 2)) for _ in range(2 * n)] if n > 1 else []

        def cost(taken):
            return sum(abs(g) for g, t in zip(gains, taken) if (g > 0) != t) + sum(c for a, b, c in edges if taken[a] != taken[b])

        assert abs(cost(html_text.source_side(gains, edges)) - min(map(cost, itertools.product([False, True], repeat=n)))) < 1e-6


def test_licence_notices(spark):
    rng = random.Random(1)
    plain = lambda n: " ".join(rng.choices("the work of this version under which a new general public was made free to use".split(), k=n))
    texts = [None, "", plain(40) + "\nLicensed under the Apache License, Version 2.0.\n" + plain(30), plain(900), plain(300) + " This work is licensed under the GNU General Public License, version 3. " + plain(300),
             "Licensed under CC BY-NC 4.0.", "Copyright laws and public works", "Licensed under CC BY 4.0."] + [plain(200) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "f") for i, t in enumerate(texts)], "doc_id bigint, text string, family string")
    got = {(r.doc_id, r.line, r.family) for r in licenses.scan(docs).collect()}
    assert got == {(2, 1, "apache"), (4, 0, "gpl"), (5, 0, "cc-by-nc"), (7, 0, "cc-by")}
    assert licenses.scan(docs.limit(0)).count() == 0


def test_every_family_is_found_by_its_short_line(spark):
    lines = {
        "apache": "Licensed under the Apache License, Version 2.0.", "mit": "Released under the MIT License.", "bsd": "Licensed under the BSD 3-Clause License.",
        "gpl": "Licensed under the GNU General Public License, version 3.", "lgpl": "Licensed under the GNU Lesser General Public License, version 3.",
        "agpl": "Licensed under the GNU Affero General Public License, version 3.", "mpl": "Licensed under the Mozilla Public License, version 2.0.", "cc-by": "Licensed under CC BY 4.0.", "cc-by-sa": "Licensed under CC BY-SA 4.0.",
        "cc-by-nc": "Licensed under CC BY-NC 4.0.", "cc-by-nd": "Licensed under CC BY-ND 4.0.", "cc-by-nc-sa": "Licensed under CC BY-NC-SA 4.0.",
        "cc-by-nc-nd": "Licensed under CC BY-NC-ND 4.0.", "cc0": "Released under CC0 1.0.", "isc": "Released under the ISC License.", "unlicense": "Released under the Unlicense.",
        "epl": "Licensed under the Eclipse Public License, version 2.0.", "boost": "Distributed under the Boost Software License, Version 1.0.", "zlib": "Released under the zlib License.", "reserved": "All rights reserved.",
    }
    assert list(lines) == licenses.FAMILIES
    texts = [*lines.items(), ("reserved", "Copyright (c) 2020 Example Inc. All rights reserved.")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.family) for r in licenses.scan(docs).collect()) == [(i, family) for i, (family, _) in enumerate(texts)]


def test_a_line_can_name_several_licences(spark):
    texts = ["Licensed under the Apache License, Version 2.0. Released under the MIT License.", "Licensed under CC BY 4.0. Licensed under the BSD 3-Clause License.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = sorted((r.doc_id, r.family) for r in licenses.scan(docs).collect())
    assert got == [(0, "apache"), (0, "mit"), (1, "bsd"), (1, "cc-by"), (2, "lgpl")]


def test_notices_wrapped_over_lines(spark):
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:"
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License."""
    lgpl = """-- This library is free software; you can redistribute it and/or
-- modify it under the terms of the GNU Lesser General Public
-- License as published by the Free Software Foundation."""
    texts = [bsd, "A title\n\n" + gpl, lgpl, "Released under the\n\nMIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted((r.doc_id, r.line, r.family) for r in licenses.scan(docs).collect()) == [(0, 0, "bsd"), (1, 2, "gpl"), (2, 0, "lgpl")]


def test_related_licences_are_told_apart_and_talk_about_licences_is_none(spark):
    found = [
        ("agpl", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as published by\nthe Free Software Foundation, either version 3 of the License."),
        ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
        ("isc", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above"),
        ("unlicense", "This is free and unencumbered software released into the public domain."),
        *[(family, f"// SPDX-License-Identifier: {name}") for family, names in licenses.IDENTIFIERS.items() for name in names],
    ]
    none = ["The council renewed the licence of the public house for another year.", "Which license is better for a library, the GNU one or the Apache one?",
            "The software was released to the public without any warranty, and the authors were not liable.", "Copyright law grants authors rights that nobody may waive."]
    docs = spark.createDataFrame(list(enumerate([text for _, text in found] + none)), "doc_id bigint, text string")
    assert sorted((r.doc_id, r.family) for r in licenses.scan(docs).collect()) == [(i, family) for i, (family, _) in enumerate(found)]
