"""All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from txnwatch.llm import personal_data as pii


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def digits(hit):
    return re.sub("[^0-9]", "", hit)


RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(p) <= 255 for p in hit.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda hit: 14 <= len(digits(hit)) <= 19 and luhn(digits(hit))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 10 <= len(digits(hit)) <= 15),
]
TEXTS = [
    None, "", "Write to ann.b@mail.example.com, or a@b.co_x@y.zz.", "é😀 10.0.0.1 and 256.1.1.1 and 1.2.3.4.5.6.7.8", "card 4539 1488 0343 6467 x",
    "card 4539-1488-0343-6468", "+1 (017) 555-7713 or +49.30.1234567", "a@b a@@b.c x.@y.z-.w @c.de", "12 34 " * 6000,
    "+1 555 " + "1" * 30, "a.b" * 9000 + "@" + "c.d" * 9000, "0.0.0.0" * 3, "call (017) 555-7713 now", "00004539148803436467 tel +1 2 3 4 5 6 7 8 9 0",
]


def test_strict_spans_equal_the_rules(documents):
    rows = documents(TEXTS).select("doc_id", pii.strict_spans(F.coalesce("text", F.lit(""))).alias("s")).collect()
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        expected = sorted((m.start(), k, m.end()) for k, (rule, ok) in enumerate(RULES) for m in re.finditer(rule, text) if ok(m[0]))
        assert [(s["start"], s["rank"], s["end"]) for s in row["s"]] == expected, text[:60]


def test_redaction_replaces_spans_and_keeps_other_columns(documents):
    docs = documents(TEXTS).withColumn("strict", F.lit("own column"))
    out = pii.redact(docs, None)
    assert out.columns == docs.columns
    rows = {r["doc_id"]: r for r in out.collect()}
    assert rows[0]["text"] is None and rows[1]["text"] == ""
    assert rows[3]["text"].startswith("é😀 [IP] and 256.1.1.1") and rows[4]["text"] == "card [CARD] x"
    assert rows[6]["text"] == "[PHONE] or [PHONE]" and rows[6]["n_chars"] == len("[PHONE] or [PHONE]")


def test_trees_add_spans_that_look_like_confirmed_ones(documents):
    texts = [f"word +1 (0{i % 90 + 10}) 555-{1000 + i} word {i}" for i in range(300)] + [f"version {i}.{i % 7}21.4444.22 word" for i in range(10, 300)]
    judge = pii.train_judge(documents(texts))
    assert judge is not None and judge.threshold >= 0.5
    row = pii.all_spans(documents(["word (017) 555-7713 word"]), judge).first()
    assert row["strict"] == [] and [(s["start"], s["end"]) for s in row["added"]] == [(5, 19)]
    assert pii.train_judge(documents([])) is None


def test_disguised_spans_are_added_and_other_numbers_stay(documents):
    personal = ["(017) 555-7713", "663-555-6869", "020 7946 0958", "01 23 45 67 89", "ann.b [at] example [dot] com", "ann at example dot org", "10[.]20[.]30[.]40",
                "4539.1488.0343.6467", "4539/1488/0343/6467"]
    other = ["on 2024-03-31 12", "version 12.345.6789", "since 1999-2003", "order 471-081-5222", "about 12 500 000", "id 1711843200", "look at this.page now"]
    # National numbers are common here, and most texts have no confirmed span.
    texts = [f"word {hit} word" for hit in personal + other] + ["reach +1 (663) 555-6869 word"] * 3 + ["word (663) 555-6869 word"] * 50
    judge = pii.train_judge(documents(texts))
    rows = {r["doc_id"]: r["text"] for r in pii.redact(documents(texts), judge).collect()}
    left = [hit for i, hit in enumerate(personal) if not re.fullmatch(r"word \[[A-Z]+\] word", rows[i])]
    taken = [hit for i, hit in enumerate(other, len(personal)) if rows[i] != texts[i]]
    assert (left, taken) == ([], [])
    # A card beside another number is found as well.
    assert "4539148803436467" not in pii.redact(documents(["word 4539148803436467 4539148 word"]), judge).first()["text"]


def test_long_text_full_of_numbers_takes_seconds(documents):
    text = " ".join(f"+1 555 {i:07d}, (017) 555-{i % 10000:04d}" for i in range(30_000))
    docs = documents([text, "word"])
    judge = pii.train_judge(documents(["reach +1 (663) 555-6869 word"] * 20))
    began = time.monotonic()
    row = pii.all_spans(docs, judge).orderBy("row.doc_id").select(F.size("strict").alias("strict"), F.size("added").alias("added")).first()
    assert row["strict"] == len(re.findall(r"\+[0-9][ ().0-9-]+[0-9]", text)) and row["added"] > 0
    assert time.monotonic() - began < 60


def test_added_spans_never_touch_strict_ones(spark):
    rng = random.Random(4)
    span = lambda: (lambda start: (start, rng.randrange(4), start + rng.randrange(1, 9), "", "", ""))(rng.randrange(900))
    sets = [(i, [span() for _ in range(rng.choice([0, 1, 40, 300]))], [span() for _ in range(rng.choice([0, 1, 200]))]) for i in range(40)]
    table = spark.createDataFrame(sets, f"id int, strict {pii.SPANS}, proposed {pii.SPANS}")
    for row in table.select("id", pii._apart(F.col("strict"), F.col("proposed")).alias("free")).collect():
        _, strict, proposed = sets[row["id"]]
        assert sorted(map(tuple, row["free"])) == sorted(p for p in proposed if not any(p[0] < s[2] and s[0] < p[2] for s in strict))


def test_report_lists_strict_and_added_spans(documents, scratch):
    documents(TEXTS).write.parquet(f"{scratch}/documents.parquet")
    for row in pii.personal_data_report(documents([]).sparkSession, scratch).collect():
        text = TEXTS[row["doc_id"]] or ""
        strict = sorted((m.start(), k, m.end()) for k, (rule, ok) in enumerate(RULES) for m in re.finditer(rule, text) if ok(m[0]))
        named = [f"{pii.KINDS[k]}:{start}:{end}" for start, k, end in strict]
        assert row["base_sha256"] == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in pii.KINDS] == [sum(k == i for _, k, _ in strict) for i in range(4)]
        assert set(named) <= set(row["spans"].split(",")) | {""}


def test_judge_learns_from_the_spans_of_every_document(documents, spark, monkeypatch):
    class Fitting(Exception):
        pass

    class Learner:
        def __init__(self, **_):
            pass

        def fit(self, rows):
            raise Fitting(rows.count())

    monkeypatch.setattr(pii, "GBTClassifier", Learner)
    few = documents([f"reach +1 (663) 555-{n} or n{n}@example.com" for n in range(1000, 1040)])
    silent = spark.range(1000, 100_000).selectExpr("id as doc_id", "'' as text", "'en' as lang", "'web' as source", "0L as n_chars")
    learnt = []
    for docs in (few, few.union(silent)):
        with pytest.raises(Fitting) as examples:
            pii.train_judge(docs)
        learnt.append(examples.value.args[0])
    assert learnt[0] == learnt[1]
