"""Text helpers shared by the corpus operators.  They run inside tasks, on one text at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words(text: str | None) -> list[bytes]:
    """UTF-8 words between runs of ASCII white space (space, tab to carriage return)."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """As ``words``, with A-Z in lower case and every other character as it is."""
    return text.encode().translate(_LOWER_ASCII).split() if text else []


def crc_remainder(key, modulus: int):
    """crc32 of a key's decimal text modulo ``modulus``: a stable split of rows into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus if isinstance(key, str) else (
        F.crc32(key.cast("string").cast("binary")) % modulus)


def spread_join(rows: DataFrame, looked_up: DataFrame, key: str, spread_by: str, *, how: str = "left",
                salts: int = 16) -> DataFrame:
    """Join rows to a table with one row per ``key`` when a few keys may hold a large share of the rows.

    Rows of a key are dealt over ``salts`` partitions by a hash of ``spread_by``, and the looked-up
    row is copied to each of them.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int")
    copies = looked_up.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", salt).join(copies, [key, "_salt"], how).drop("_salt")
