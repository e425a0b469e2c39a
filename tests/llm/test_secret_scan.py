"""The forest on held-out findings and on texts with made-up keys."""

import hashlib

from fleetlens.llm import secret_scan


def key(i, size=40):
    """A random string that stands for a credential in these tests."""
    return hashlib.sha1(str(i).encode()).hexdigest()[:size]


def test_secrets_are_found_and_hidden(spark):
    texts = [None, "", f'é token = "{key(1)}" done', f"card 4111111111111111 and /usr/share/words/number12.txt", f"API_KEY={key(2, 32)} x {key(3)}/a.b",
             f'secret: "{key(4)}" then 1234567890123456 then password = {key(5)}', "the usual words of the usual text " * 2000]
    docs = spark.createDataFrame([*[(i, t, "h") for i, t in enumerate(texts)], (2, texts[2], "h")], "doc_id bigint, text string, hash string")
    got = sorted((r.doc_id, r.value, r.start) for r in secret_scan.scan(docs).collect() if r.value != key(3) + "/a.b")
    assert got == sorted((i, key(*k), texts[i].index(key(*k))) for i, k in [(2, [1]), (2, [1]), (4, [2, 32]), (5, [4]), (5, [5])])
    hidden = secret_scan.hide_secrets(docs)
    assert hidden.columns == docs.columns
    rows = sorted(((r.doc_id, r.text) for r in hidden.collect()), key=str)
    assert len(rows) == len(texts) + 1
    after = dict(rows)
    assert after[0] is None and after[3] == texts[3] and after[6] == texts[6]
    assert after[2] == 'é token = "[SECRET]" done'
    assert after[5] == 'secret: "[SECRET]" then 1234567890123456 then password = [SECRET]'
    assert secret_scan.hide_secrets(docs.limit(0)).count() == 0


def test_held_out_findings(spark):
    words = spark.createDataFrame([(w,) for w in "river stone paper garden window market".split()], "word string")
    made = secret_scan.example_findings(spark, words, 900).withColumn("fold", secret_scan.F.pmod(secret_scan.F.xxhash64("value"), secret_scan.F.lit(3))).cache()
    model = secret_scan.train(made.where("fold > 0").drop("fold"), words)
    judged = model.transform(secret_scan.with_features(made.where("fold = 0"), words))
    assert judged.where("prediction = label").count() >= 0.97 * judged.count() > 100


def test_values_of_credential_names_are_found_whatever_they_look_like(spark):
    # All passwords and keys here are made up for the test.
    secrets = ['password = "hunter2"', 'api_key = "qhwzkrtvbnxplmcd"', "DB_PASSWORD='x9$Kq!vT2&z'", "pwd: 7$hKq!w2"]
    plain = ["The key: river and stone", "token = river.stone()", "password = paper_garden"]
    texts = secrets + plain + ["river stone paper garden window market " * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    after = [r.text for r in secret_scan.hide_secrets(docs).orderBy("doc_id").collect()]
    assert after == ['password = "[SECRET]"', 'api_key = "[SECRET]"', "DB_PASSWORD='[SECRET]'", "pwd: [SECRET]", *texts[4:]]


def test_hashes_and_ids_are_left_alone(spark):
    # The password is made up for the test.
    sha = hashlib.sha256(b"file").hexdigest()
    plain = [f"fixed in commit {key(7)} of river", f"the garden sha256: {sha} ok", f'window id="{sha[:8]}-{sha[8:12]}-{sha[12:16]}-{sha[16:20]}-{sha[20:32]}" ok', f"paper checksum {sha}", "see http://host:8080/a and mail@host"]
    texts = plain + ["postgres://river:hunter22@host/db", "river stone paper garden window market " * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    after = [r.text for r in secret_scan.hide_secrets(docs).orderBy("doc_id").collect()]
    assert after == [*plain, "postgres://river:[SECRET]@host/db", texts[-1]]
