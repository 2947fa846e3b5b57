import hashlib
import random
import re

from pyspark.sql import functions as F

from txnwatch.llm.exact_copies import exact_copies, with_chunks


def expected(rows):
    """The same groups by comparing whole texts."""
    normal = [re.sub(r"[ \t-\r]+", " ", text or "") for _, text in rows]
    out = []
    for (doc_id, _), text in zip(rows, normal):
        ids = [i for (i, _), other in zip(rows, normal) if other == text]
        keep = min((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(df):
    return sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in df.collect()), key=repr)


def made_up_rows():
    rng = random.Random(5)
    long = " ".join(rng.choice(["naïve", "b", "cc", "ddd", "日本"]) + str(rng.randrange(50)) for _ in range(5000))
    texts = ["a b", "a  b", "a\t\nb", "a b ", " a b", "a b", "A b", "", None, " ", "\n", "x", long, long.replace(" ", "\n"), long + " x", "x " + long]
    texts += ["one long word" * 3000] * 3
    return [(10 + i, t) for i, t in enumerate(texts)] + [(None, "a b"), (None, "alone"), (11, "a b"), (10, "a b")]


def test_groups_equal_comparison_of_whole_texts(documents):
    rows = made_up_rows()
    docs = documents([(i, t, "en", "web") for i, t in rows])
    result = exact_copies(docs)
    assert found(result) == expected(rows)
    kept = [r["text_sha256"] for r in result.collect() if r["kept"]]
    assert len(kept) == len(set(kept)) == len({r[3] for r in expected(rows)})


def test_chunks_with_one_hash_are_told_apart(documents):
    rows = [(i, t) for i, t in enumerate(["a b c", "a c b", "c b a", "a b  c", "abcd", "abcde", None])]
    docs = documents([(i, t, "en", "web") for i, t in rows])
    assert found(exact_copies(docs, chunk_hash=lambda c: F.length(c).cast("long"), words_per_chunk=2)) == expected(rows)


def test_chunks_follow_the_content(documents):
    rng = random.Random(3)
    passage = " ".join(str(rng.randrange(10**6)) for _ in range(3000))
    chunks = [set(r["chunks"]) for r in with_chunks(documents([passage, "some words in front " + passage])).collect()]
    assert len(chunks[0]) > 10 and len(chunks[0] & chunks[1]) >= len(chunks[0]) - 1


def test_empty_table_and_clashing_columns(documents):
    assert exact_copies(documents([])).count() == 0
    docs = documents(["x", "x"]).withColumn("recipe", F.lit(1)).withColumn("row", F.lit(2)).withColumn("size", F.lit(3))
    assert found(exact_copies(docs)) == expected([(0, "x"), (1, "x")])
