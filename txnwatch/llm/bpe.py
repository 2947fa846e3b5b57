"""Byte-level BPE encoding and decoding with a two-tier lookup.

Texts are split into pre-tokens.  A pre-token that is itself a vocabulary entry is resolved by a
minimal perfect hash in one step.  Any other one is merged from its bytes: a heap holds the ranks of
adjacent pairs, and the parts form a linked list, so a pre-token of n bytes takes O(n log n) steps.
"""

from __future__ import annotations

import array
import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.session import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No pre-token holds a word and what follows its white space, so texts may be cut there first.  Unicode
# white space is listed because the standard module's own class also holds four control characters.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
MOST_KNOWN = 1 << 20  # chunks, of about 200 bytes each
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> list[bytes]:
    """Vocabulary entries in rank order from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("ranks must be 0, 1, 2, ... without gaps")
    return [token for _, token in pairs]


def _mix(hashes: np.ndarray, seed) -> np.ndarray:
    """A second hash of 64-bit hashes for a given seed (or one seed per hash)."""
    with np.errstate(over="ignore"):
        x = (hashes ^ (np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)


class PerfectHash:
    """Minimal perfect hash: n keys to n slots, by one displacement seed per bucket of keys."""

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        hashes = self.hashes(keys)
        self.n_buckets = max(1, n)
        buckets = hashes % np.uint64(self.n_buckets)
        order = np.argsort(buckets, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1) if n else []
        self.seeds = np.zeros(self.n_buckets, np.int64)
        self.keys_at = np.zeros(n, np.int64)
        free = np.ones(n, bool)
        single = []
        for group in sorted(groups, key=len, reverse=True):
            bucket = int(buckets[group[0]])
            if len(group) == 1:
                single.append((bucket, group[0]))
                continue
            seed = 1
            while True:
                slots = _mix(hashes[group], seed) % np.uint64(n)
                if free[slots].all() and len(set(slots.tolist())) == len(group):
                    break
                seed += 1
            self.seeds[bucket], free[slots], self.keys_at[slots] = seed, False, group
        # Lone keys take the slots that are left, named directly by a negative seed.
        for (bucket, key), slot in zip(single, np.flatnonzero(free), strict=True):
            self.seeds[bucket], self.keys_at[slot] = -1 - slot, key

    @staticmethod
    def hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    def candidates(self, keys: list[bytes]) -> np.ndarray:
        """For each key, the only stored key that can be equal to it, as its index."""
        if not len(self.keys_at):
            return np.full(len(keys), -1)
        hashes = self.hashes(keys)
        seeds = self.seeds[hashes % np.uint64(self.n_buckets)]
        hashed = (_mix(hashes, np.maximum(seeds, 0)) % np.uint64(len(self.keys_at))).astype(np.int64)
        return self.keys_at[np.where(seeds < 0, -1 - seeds, hashed)]


class ByteBpe:
    """Encoder and decoder over a rank file.  ``encode`` matches the standard rank-merge procedure."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, pattern
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.whole = PerfectHash(tokens)
        self.byte_ids = [self.ranks[bytes([b])] for b in range(256)]
        self.known: dict[str, bytes] = {}
        self.pair_ids = {(a, b): self.ranks.get(bytes([a, b]), len(tokens)) for a in range(256) for b in range(256)}

    def __reduce__(self):
        return _of_process, (hashlib.sha256(b"".join(self.tokens)).digest(), self.tokens, self.pattern)

    def merge(self, piece: bytes) -> list[int]:
        """Merge the bytes of a piece, lowest rank first and leftmost among equals."""
        rank_of, end, none = self.ranks.get, len(piece), len(self.tokens)
        after = list(range(1, end + 1))   # start of the next part, for the start of each part
        before = list(range(-1, end))     # start of the previous part
        ids = list(map(self.byte_ids.__getitem__, piece))
        joined = list(map(self.pair_ids.__getitem__, zip(piece, piece[1:])))  # id of a part joined with the next one
        joined.append(none)
        heap = [rank * end + i for i, rank in enumerate(joined) if rank != none]
        heapq.heapify(heap)
        pop, push = heapq.heappop, heapq.heappush
        while heap:
            top = pop(heap)
            left = top % end
            if joined[left] != top // end or joined[left] == none:
                continue  # one of the two parts has changed since
            middle = after[left]
            stop = after[left] = after[middle]
            ids[left], before[stop], joined[middle] = joined[left], left, none
            if stop < end:
                joined[left] = rank = rank_of(piece[left:after[stop]], none)
                if rank != none:
                    push(heap, rank * end + left)
            else:
                joined[left] = none
            start = before[left]
            if start >= 0:
                joined[start] = rank = rank_of(piece[start:stop], none)
                if rank != none:
                    push(heap, rank * end + start)
        merged, at = [], 0
        while at < end:
            merged.append(ids[at])
            at = after[at]
        return merged

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each pre-token as 32-bit integers: one perfect-hash lookup for all, merging for those it misses."""
        raw = [piece.encode() for piece in pieces]
        found = self.whole.candidates(raw).tolist()
        pack = array.array
        return [pack("i", (i,) if i >= 0 and self.tokens[i] == piece else self.merge(piece)).tobytes()
                for i, piece in zip(found, raw, strict=True)]

    def learn(self, chunks: Iterable[str]) -> None:
        """Encode chunks that are not known yet, split by the pattern."""
        new = [*set(chunks).difference(self.known)]
        split = regex.compile(self.pattern).findall
        pieces = [own if len(own := split(chunk)) > 1 else None for chunk in new]
        whole = [chunk for chunk, own in zip(new, pieces) if own is None]
        parts = [*set(chain.from_iterable(filter(None, pieces))).difference(self.known)]
        self.known.update(zip(whole, self.encode_pieces(whole), strict=True))
        encoded = dict(zip(parts, self.encode_pieces(parts), strict=True))
        for chunk, own in zip(new, pieces):
            if own is not None:
                self.known[chunk] = b"".join([encoded.get(piece) or self.known[piece] for piece in own])

    def encode_batch(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text as one Arrow list array.

        Chunks stay known from batch to batch, up to a number that bounds the memory.
        """
        offsets, ids = [0], []
        for low in range(0, len(texts), 200):
            chunked = [CHUNKS.findall(text or "") for text in texts[low:low + 200]]
            if len(self.known) > MOST_KNOWN:
                self.known.clear()
            self.learn(chain.from_iterable(chunked))
            for chunks in chunked:
                ids.append(b"".join(map(self.known.__getitem__, chunks)))
                offsets.append(offsets[-1] + len(ids[-1]) // 4)
        flat = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(ids))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


# Encoders of this process.  Tasks that follow each other in one worker share what is known.
_ENCODERS: dict[tuple[bytes, str], ByteBpe] = {}


def _of_process(digest: bytes, tokens: list[bytes], pattern: str) -> ByteBpe:
    if (digest, pattern) not in _ENCODERS:
        _ENCODERS[digest, pattern] = ByteBpe(tokens, pattern)
    return _ENCODERS[digest, pattern]


def load_bpe(path: str | None = None, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The encoder for a rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    return ByteBpe(read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)), pattern)


def encoded(bpe: ByteBpe, text: Column) -> Column:
    """Token ids of a text column as array<int>.  Null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return bpe.encode_batch(texts.to_pylist())

    return encode(text)


def decoded(bpe: ByteBpe, ids: Column) -> Column:
    """Bytes of an id array, as binary.  A null array gives empty bytes; an id outside the vocabulary fails."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array((bpe.decode(x.values.to_numpy().tolist()) if x.is_valid else b"" for x in lists), pa.binary())

    return decode(ids)


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document: number of tokens, digest of the ids and digest of the decoded bytes.

    Texts are encoded whole, one row out per row in, repeated rows included; a null text counts as
    empty.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    bpe = load_bpe(ranks_path)
    ids = docs.select("doc_id", encoded(bpe, F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(bpe, F.col("ids")), 256).alias("decoded_sha256"),
    )


def token_digest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return token_digests(read_table(spark, tables_dir, "documents"))


def tokenize_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to checked against the original."""
    bpe = load_bpe()
    ids = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"), encoded(bpe, F.col("text")).alias("ids"))
    same = decoded(bpe, F.col("ids")) == F.col("text").cast("binary")
    return ids.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("decodes_to_text"))
