import base64
import hashlib
import math
from collections import Counter

from pyspark.sql import functions as F

from txnwatch.llm import mixing, warc


def test_archives_round_trip_and_refer_to_the_first_copy(spark, scratch):
    html = {1: "<p>é</p>" * 50, 2: None, 3: "<p>é</p>" * 50, 4: "", 5: "x" * 300_000, 6: "<p>é</p>" * 50, 7: "WARC/1.1\r\n\r\n"}
    pages = [(k, f"http://a.example/{k}?q=é x\n", v, "extra") for k, v in html.items()] + [(3, None, html[3], None), (None, None, "", None)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, digest string")
    for least, referring in ((0, {3: 1, 6: 1, 4: 2}), (100, {3: 1, 6: 1}), (10**6, {})):
        folder = f"{scratch}/archive-{least}"
        warc.write_archives(table, folder, least_revisit_bytes=least, archive_bytes=5000)
        rows = warc.read_archives(spark, folder).collect()
        assert len(rows) == len(pages)
        for r in rows:
            full = (html.get(r["page_id"]) or "").encode()
            assert r["payload_bytes"] == len(full)
            assert r["payload_digest"] == base64.b32encode(hashlib.sha1(full).digest()).decode()
            assert r["refers_to"] == referring.get(r["page_id"])
            assert r["record_type"] == ("revisit" if r["refers_to"] else "response")
            assert r["payload"] == (None if r["refers_to"] else full)


def test_dictionary_is_embedded_and_saves_space():
    records = [warc.record(i, "http://a.example/", f"<html><body class='page'>{i * 7919} {i}</body></html>".encode(), None, "2024-01-01T00:00:00Z")
               for i in range(3000)]
    archive = warc.pack(records, dictionary_bytes=4096)
    assert archive[:4] == bytes.fromhex("5d2a4d18") and archive[8:12] == bytes.fromhex("37a430ec")
    assert len(archive) < 0.5 * sum(len(warc.zstandard.compress(r)) for r in records)
    assert sum(1 for _ in warc.unpack(archive)) == 3000


def test_archiving_no_pages(spark, scratch):
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_archives(empty, f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_poisson_table_matches_the_law(spark):
    for rate in (0.0, 0.3, 7.5, 64.0):
        below = spark.range(1).select(mixing.poisson_table(F.lit(rate)).alias("t")).first()["t"]
        p, total = 2.718281828459045 ** -rate, 0.0
        for k, value in enumerate(below):
            total += p
            p *= rate / (k + 1)
            assert abs(value - total) < 1e-9
        assert below[-1] > 1 - 1e-12


def test_sources_reach_their_weights(spark, documents):
    docs = documents([(i, "t", "en", "big" if i % 10 else "small") for i in range(20_000)]).withColumn("_copy", F.lit(1))
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 3})
    assert mixed.columns == docs.columns
    found = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(found["small"] - 15_000) < 600 and abs(found["big"] - 5_000) < 400
    counts = Counter(r["doc_id"] for r in mixed.select("doc_id").collect())
    again = Counter(r["doc_id"] for r in mixing.mix_sources(docs.repartition(7), {"big": 1, "small": 3}).select("doc_id").collect())
    assert counts == again and 3 < max(counts.values())


def test_large_rates_missing_sources_and_empty_tables(documents):
    docs = documents([(1, "a", None, None), (2, None, "en", "web"), (3, "c", "en", "web")])
    assert abs(mixing.mix_sources(docs, total=3000).count() - 3000) < 300
    assert {r["doc_id"] for r in mixing.mix_sources(docs, {"web": 1.0}, total=100).collect()} == {2, 3}
    assert mixing.mix_sources(documents([])).count() == 0


def test_every_document_is_repeated_as_a_plain_inversion_says(documents):
    docs = documents([(i, "t", "en", "big" if i % 4 else "small") for i in range(400)])
    found = Counter(r["doc_id"] for r in mixing.mix_sources(docs, {"big": 1, "small": 3}, total=900, seed=5).collect())
    rates = {"big": 900 * 0.25 / 300, "small": 900 * 0.75 / 100}
    expected = Counter()
    for i, source, u in docs.select("doc_id", "source", mixing.uniform(F.lit(5), F.col("doc_id"), F.lit(1))).collect():
        p = below = math.exp(-rates[source])
        while below <= u:
            expected[i] += 1
            p *= rates[source] / expected[i]
            below += p
    assert found == expected
