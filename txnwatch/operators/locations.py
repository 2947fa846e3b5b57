"""Find the country meant by a stored location that the map lookup misses."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_TYPO_LENGTH = 5
_IGNORED = regex.compile(r"[\p{M}\p{White_Space}]")


def plain_form(text: str) -> str:
    """A text without accents, white space and capitals."""
    return _IGNORED.sub("", unicodedata.normalize("NFD", text)).lower()


def repaired_locations(stored: DataFrame, places: DataFrame) -> DataFrame:
    """One row per distinct location with the country and the map point it stands for.

    ``match`` is the first rule that any country meets: ``exact``; ``form``, the same but for case, accents and
    spaces; ``typo``, one character more, less or other in the plain form of a country with five or more.  Without such a country, or with
    several, it is null, as are the country and its point.  Null locations have no row.

    Two texts that differ in one character are equal after leaving out at most one from each.  Both sides are joined on
    these shortened forms, so no location is compared with every country.
    """
    def plain(texts: pa.Array) -> pa.Array:
        return pa.array([None if x is None else plain_form(x) for x in texts.to_pylist()], pa.string())

    form = F.arrow_udf(plain, "string")
    names = places.select("country", "latitude", "longitude", form(F.col("country")).alias("name"))
    longest = names.agg(F.coalesce(F.max(F.length("name")), F.lit(0))).first()[0] + 1
    seen = stored.where("location is not null").groupBy("location").agg(F.count("*").alias("payments")).withColumn("form", form(F.col("location")))

    def shortened(name: str):
        places_in = F.when(F.length(name).between(1, longest), F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
        without = F.transform(places_in, lambda i: F.concat(F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.length(name))))
        return F.explode(F.array_distinct(F.concat(F.array(name), without))).alias("key")

    pairs = seen.select("location", "form", shortened("form")).join(names.select("*", shortened("name")), "key").drop("key").distinct()
    typo = (F.levenshtein("form", "name") == 1) & (F.length("name") >= LEAST_TYPO_LENGTH)
    rule = F.when(F.col("location") == F.col("country"), 0).when(F.col("form") == F.col("name"), 1).when(typo, 2)
    met = pairs.withColumn("rule", rule).where("rule is not null").groupBy("location", "rule").agg(
        F.count("*").alias("countries"), F.min(F.struct("country", "latitude", "longitude")).alias("place"))
    best = met.groupBy("location").agg(F.min(F.struct("rule", "countries", "place")).alias("best")).where("best.countries = 1")
    return seen.join(best, "location", "left").select(
        "location", "payments", F.get(F.array(*map(F.lit, ("exact", "form", "typo"))), F.col("best.rule")).alias("match"), "best.place.*")
