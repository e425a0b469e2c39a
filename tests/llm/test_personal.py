"""Personal data against plain Python patterns, and discovery in contexts. All names and numbers are made up."""

import random
import re

from fleetlens.llm import personal

SLOW = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def slow_spans(text):
    out = []
    for kind, pattern in SLOW.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(x) > 255 for x in m[0].split(".")) or kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)) or kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((kind, m.start(), m.end()))
    return out


def test_known_formats_equal_plain_patterns(spark):
    rng = random.Random(6)
    texts = [None, "", "é a.b@c.d.e 漢", "a@b.c%x@d.e", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "4111 1111-1111 1111 and +1 (504) 555-0199.", "9" * 20_000, "a" * 50_000, "1.1.1.1 " * 2000]
    texts += ["".join(rng.choices("01259.@+- ab()é\n", k=rng.randrange(90))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    got = {r.doc_id: [tuple(s) for s in r.known] for r in personal.find_personal_data(docs).collect()}
    assert got == {i: slow_spans(t) for i, t in enumerate(texts)}
    assert personal.find_personal_data(docs.limit(0)).count() == 0


def test_contexts_reveal_other_identifiers(spark):
    known = [(i, f"write to user{i}@mail.example soon, as agreed in {1900 + i}") for i in range(30)]
    docs = spark.createDataFrame([*known, (90, "please write to jo77(at)mail now"), (91, "built in 1984 by hand"), (91, "built in 1984 by hand")], "doc_id bigint, text string")
    rows = personal.find_personal_data(docs).collect()
    assert len(rows) == 33
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in rows}
    assert got[90] == [("email", 16, 28)] and got[91] == []
    assert all(got[i] == slow_spans(t) for i, t in known)
