from txnwatch.operators.locations import plain_form, repaired_locations
from txnwatch.plans import analysis_jobs


def one_edit(a, b):
    """Whether one character inserted, deleted or replaced makes both equal."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def by_hand(location, countries):
    for match, rule in [("exact", lambda c: c == location), ("form", lambda c: plain_form(c) == plain_form(location)),
                        ("typo", lambda c: len(plain_form(c)) >= 5 and one_edit(plain_form(c), plain_form(location)))]:
        found = [c for c in countries if rule(c)]
        if found:
            return (match, found[0]) if len(found) == 1 else (None, None)
    return None, None


def test_locations_equal_comparison_with_every_country(spark):
    countries = ["Japan", "UK", "Côte d'Ivoire", "Niger", "Nigeria", "Gambia", "Zambia", "japan"]
    locations = ["Japan", "JAPAN", " ja pan", "japan", "Jpan", "UK", "uk", "UKK", "Cote d’Ivoire", "COTE D'IVOIRE", "Nigerr", "Nigera", "ambia",
                 "Gambiä", "", " ", "x" * 5000, "Nowhere", None, "Zambia", "Zambia"]
    stored = spark.createDataFrame([(x,) for x in locations], "location string")
    places = spark.createDataFrame([(c, float(i), -float(i)) for i, c in enumerate(countries)], "country string, latitude double, longitude double")
    rows = repaired_locations(stored, places).collect()
    assert sorted(r["location"] for r in rows) == sorted({x for x in locations if x is not None})
    for r in rows:
        assert (r["match"], r["country"]) == by_hand(r["location"], countries), r
        assert r["payments"] == locations.count(r["location"])
        assert r["latitude"] == (None if r["country"] is None else float(countries.index(r["country"])))
    assert {r["match"] for r in repaired_locations(stored, places.limit(0)).collect()} == {None}


def test_repair_places_more_payments_than_the_exact_lookup(spark, odd_tables):
    rows = analysis_jobs.location_repair_job(spark, odd_tables).collect()
    stored = spark.read.parquet(f"{odd_tables}/scored_transactions.parquet")
    assert sum(r["payments"] for r in rows) == stored.where("location is not null").count()
    assert sum(r["payments"] for r in rows if r["match"]) > sum(r["payments"] for r in rows if r["match"] == "exact") > 0
