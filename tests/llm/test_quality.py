import random
from collections import Counter

import pytest

from txnwatch.llm import quality_classifier as qc
from txnwatch.llm import quality_rules as qr

WORDS = "river stone market garden window letter table summer bread music paper harbour lantern copper meadow".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def junk(rng, n):
    return " ".join(rng.choice(WORDS).upper() + "###" for _ in range(n))


@pytest.mark.parametrize("text", ["", "a b c d e a b c d e", "a a a a a a a", "x y a b c d e f a b c d e z", "a b c d"])
def test_repeated_words_by_brute_force(text):
    tokens = text.split()
    windows = [tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
    assert qr.repeated_words(tokens) == len(covered)


def test_text_counts():
    counts = dict(zip(qr.COUNTS, qr.text_counts("Aé #b\n\n#b x\n#b x y\n#b x\n"), strict=True))
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"], counts["n_dup_lines"]) == (8, 15, 4, 1)
    assert set(qr.text_counts(None)) == {0}


def test_rules_adapt_to_each_source(documents):
    rng = random.Random(5)
    rows = [(i, prose(rng, 60), "en", "news") for i in range(60)]
    rows += [(100 + i, junk(rng, 60), "en", "code") for i in range(60)]       # symbols are usual in this source
    rows += [(200, junk(rng, 60), "en", "news"), (201, None, None, None), (202, "too short", "en", "news"),
             (203, prose(rng, 60), None, None), (204, "a b c d e " * 9, "en", "news"), (200, junk(rng, 60), "en", "news")]
    out = {r["doc_id"]: r for r in qr.judge(documents(rows), min_documents=30).collect()}
    assert all(out[i]["kept"] for i in range(60)) and all(out[100 + i]["kept"] for i in range(60))
    assert [out[i]["kept"] for i in (200, 201, 202, 203, 204)] == [False, False, False, True, False]
    assert [out[i]["base_failed"] for i in (200, 201, 202, 203, 204)] == [False, True, True, False, True]
    assert qr.judge(documents([])).count() == 0


def test_pair_term_equals_the_sum_over_pairs():
    rng = random.Random(2)
    rows = [qc.features(prose(rng, 20)) for _ in range(4)]
    machine = qc.fit(rows, qc.np.array([0.0, 1.0, 0.0, 1.0]), epochs=1)
    slots, values = rows[0]
    pairs = sum(machine.factors[slots[i]] @ machine.factors[slots[j]] * values[i] * values[j]
                for i in range(len(slots)) for j in range(i))
    assert machine.margin(slots, values) == pytest.approx(machine.bias + machine.linear[slots] @ values + pairs)


def test_classifier_on_held_out_documents(spark, documents):
    rng = random.Random(9)
    texts = [prose(rng, rng.randrange(5, 80)) if i % 3 else junk(rng, rng.randrange(5, 80)) for i in range(300)]
    docs = documents([*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)] + [(300, None, None), (0, 0, 0)],
                                   "doc_id bigint, quality int, toxic int")
    machine = qc.train(docs, labels)
    held_out = [r["doc_id"] for r in docs.where(qc.crc_remainder("doc_id", 5) == 0).collect() if r["doc_id"] < 300]
    assert len(held_out) > 30
    assert all((machine.score(texts[i]) >= qc.ACCEPTED) == bool(i % 3) for i in held_out)
    assert 0 <= machine.score(None) == machine.score("") <= 1


def test_without_labels_every_text_gets_the_same_score(spark, documents):
    machine = qc.train(documents(["a"]), spark.createDataFrame([], "doc_id bigint, quality int"))
    assert machine.score("a b") == machine.score(None) == pytest.approx(0.5)
