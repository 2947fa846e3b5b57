import hashlib

import numpy as np

from txnwatch.llm import fingerprints as fp


def test_paragraphs_can_be_reordered_inserted_and_deleted():
    lines = ["The first paragraph is here.", "", "Another one, somewhat longer than the first.", "Ünïcode text at the end"]
    whole = fp.text_vector("\n".join(lines))
    assert np.array_equal(whole, fp.text_vector("\n".join(reversed(lines))))
    assert np.array_equal(whole, sum(fp.paragraph_vector(line) for line in lines))
    assert np.array_equal(fp.insert(fp.text_vector("\n".join(lines[1:])), lines[0]), whole)
    assert np.array_equal(fp.delete(whole, lines[3]), fp.text_vector("\n".join(lines[:3])))
    assert np.array_equal(fp.from_text(fp.to_text(whole)), whole)
    assert not np.array_equal(whole, fp.text_vector("\n".join(lines) + "."))


def test_likeness_follows_the_share_of_common_text():
    rng = np.random.default_rng(1)
    a, b = ("".join(rng.choice(list("abcdefghij klmn"), 6000)) for _ in range(2))
    assert fp.likeness(fp.text_vector(a), fp.text_vector(a)) == 1.0
    assert fp.likeness(fp.text_vector(a), fp.text_vector(b)) < 0.3
    assert 0.7 < fp.likeness(fp.text_vector(a), fp.text_vector(a[:5000] + b[:1000])) < 0.95


def test_every_document_is_compared_with_the_next_one(spark, documents):
    texts = ["one text", None, "", "déjà vu " * 40, "x", "one text", "y" * 70000] + [f"text {i} " * i for i in range(40)]
    ids = [i * i - 50 for i in range(len(texts))]
    docs = documents([(i, t, None, None) for i, t in zip(ids, texts)])
    for blocks in (1, 4, 300):
        rows = {r["doc_id"]: r for r in fp.compare_with_next(docs, blocks).collect()}
        assert len(rows) == len(texts)
        for k, doc_id in enumerate(ids):
            text, following = texts[k] or "", texts[k - 1] or ""
            half = len(text) // 2
            edited = text[:len(text) - half] + following[:half]
            assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert rows[doc_id]["fingerprint"] == fp.to_text(fp.text_vector(text))
            assert rows[doc_id]["near_next"] == fp.likeness(fp.text_vector(text), fp.text_vector(following))


def test_empty_single_and_repeated_rows(documents):
    assert fp.compare_with_next(documents([])).collect() == []
    assert fp.compare_with_next(documents(["only"])).first()["near_next"] == 1.0
    repeated = documents([(1, "a", None, None), (1, "a", None, None), (1, "b", None, None), (2, "c", None, None)])
    assert fp.compare_with_next(repeated).count() == 4
