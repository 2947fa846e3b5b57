import hashlib
import os
import random

import pytest
import tiktoken

from txnwatch.llm import bpe


@pytest.fixture(scope="module")
def encoder():
    return bpe.load_bpe()


@pytest.fixture(scope="module")
def reference(encoder):
    return tiktoken.Encoding("reference", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_perfect_hash_finds_every_entry_in_a_slot_of_its_own(encoder):
    assert sorted(encoder.whole.keys_at.tolist()) == list(range(len(encoder.tokens)))
    assert encoder.whole.candidates(encoder.tokens).tolist() == list(range(len(encoder.tokens)))


def test_encoding_equals_the_reference_library_and_decodes_back(encoder, reference):
    rng = random.Random(3)
    texts = ["", " ", "\n\n a", "a" * 5000, "it's we'll\x1c\x85　x", "<|endoftext|>", "中文 текст 😀﻿"]
    texts += ["".join(rng.choices("aabt  \n\t'sreéèñ中😀109.,<|>hing", k=rng.randrange(90))) for _ in range(800)]
    for text, ids in zip(texts, encoder.encode_batch(texts).to_pylist(), strict=True):
        assert ids == reference.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_digests_of_a_table(documents, reference):
    texts = ["The cat sat.", None, "", "The cat sat.", "ünï " * 3000]
    rows = {r["doc_id"]: r for r in bpe.token_digests(documents(texts)).collect()}
    for doc_id, text in enumerate(texts):
        ids = reference.encode_ordinary(text or "")
        assert rows[doc_id]["n_tokens"] == len(ids)
        assert rows[doc_id]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[doc_id]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.token_digests(documents([])).collect() == []


def test_rank_files_with_gaps_are_refused(scratch):
    path = os.path.join(scratch, "ranks")
    with open(path, "w") as out:
        out.write("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        bpe.read_ranks(path)
