from pyspark.sql import functions as F

from txnwatch.operators.scoring import parse_messages

GOOD = ('{"account_id": 11111, "transaction_amount": 120.5, "transaction_time": "2024-09-19 02:25:21", '
        '"location": "USA", "transaction_method": "CreditCard", "user_transactions_last_24h": 8}')


def _parse(spark, payloads):
    df = spark.createDataFrame(
        [(0, i, p) for i, p in enumerate(payloads)], "kafka_partition int, msg_offset bigint, payload string"
    )
    return {r["msg_offset"]: r for r in parse_messages(df).collect()}


def test_well_formed_payload(spark):
    r = _parse(spark, [GOOD])[0]
    assert r["account_id"] == 11111 and r["transaction_amount"] == 120.5
    assert r["location"] == "USA" and r["user_transactions_last_24h"] == 8 and r["is_object"]
    assert r["transaction_time"].strftime("%Y-%m-%d %H:%M:%S") == "2024-09-19 02:25:21"


def test_unparseable_payloads_give_all_null_fields(spark):
    # Deliberately damaged payloads, made up for the test.
    bad = ["not json", "", None, "[" + GOOD + "]", GOOD[:40], "<html><body>502</body></html>", "12", '"text"']
    out = _parse(spark, bad)
    for r in out.values():
        assert not r["is_object"]
        assert all(r[c] is None for c in ["account_id", "transaction_amount", "transaction_time", "location",
                                          "transaction_method", "user_transactions_last_24h"])


def test_mistyped_fields_null_only_themselves(spark):
    payloads = [
        GOOD.replace("11111", '"11111"'),                       # quoted account id
        GOOD.replace("120.5", '"120.5"'),                       # quoted amount
        GOOD.replace('"USA"', "42"),                            # number where a string belongs
        GOOD.replace('"CreditCard"', '{"a": 1}'),               # object where a string belongs
        GOOD.replace("2024-09-19 02:25:21", "19/09/2024 02:25"),
        GOOD.replace("2024-09-19 02:25:21", "yesterday"),
        GOOD.replace(": 8}", ": 8.0}"),                         # float where an integer belongs
        GOOD.replace("11111", "11111.0"),
    ]
    out = _parse(spark, payloads)
    nulled = ["account_id", "transaction_amount", "location", "transaction_method", "transaction_time",
              "transaction_time", "user_transactions_last_24h", "account_id"]
    for i, field in enumerate(nulled):
        r = out[i]
        assert r["is_object"]
        assert r[field] is None, (i, field)
        others = [c for c in ["account_id", "transaction_amount", "location", "transaction_method",
                              "user_transactions_last_24h"] if c != field]
        assert all(r[c] is not None for c in others), (i, r)


def test_time_forms_and_extra_fields(spark):
    payloads = [
        GOOD.replace("2024-09-19 02:25:21", "2024-09-19T02:25:21Z"),
        GOOD.replace("2024-09-19 02:25:21", "2024-09-19T04:25:21.500+02:00"),
        GOOD.replace("}", ', "device": "d-1", "note": "' + "x" * 5000 + '"}'),
        GOOD.replace('"transaction_amount": 120.5, ', ""),
        GOOD.replace("120.5", "-3"),
        '{"location": "caf\\u00e9", "Location": "other"}',
    ]
    out = _parse(spark, payloads)
    assert out[0]["transaction_time"].strftime("%H:%M:%S") == "02:25:21"
    assert out[1]["transaction_time"].strftime("%H:%M:%S.%f") == "02:25:21.500000"
    assert out[2]["account_id"] == 11111 and out[2]["location"] == "USA"
    assert out[3]["transaction_amount"] is None and out[3]["account_id"] == 11111
    assert out[4]["transaction_amount"] == -3.0
    assert out[5]["location"] == "café"


def test_hour_is_utc_whatever_the_session_zone(spark):
    from txnwatch.functions.features import utc_hour

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = _parse(spark, [GOOD])[0]
        df = spark.createDataFrame([(out["transaction_time"],)], "t timestamp")
        assert df.select(utc_hour(F.col("t"))).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
