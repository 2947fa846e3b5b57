"""Property test: the parse follows the field rules for arbitrary payload objects."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txnwatch.operators.scoring import parse_messages

TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")

# Values of every JSON type, some of them in the wrong place on purpose.
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.integers(min_value=2**31, max_value=2**62),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="abcXYZ 0123456789-:/éü", max_size=12),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda d: d.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.lists(st.integers(0, 3), max_size=2),
)
FIELDS = ["account_id", "transaction_amount", "transaction_time", "location", "transaction_method",
          "user_transactions_last_24h"]
payloads = st.dictionaries(st.sampled_from(FIELDS + ["device", "Location"]), scalars, max_size=8)


def expected(obj):
    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    a = obj.get("account_id")
    amt = obj.get("transaction_amount")
    t = obj.get("transaction_time")
    c = obj.get("user_transactions_last_24h")
    time = None
    if isinstance(t, str) and TIME_RE.match(t):
        text = t if t.endswith("Z") or re.search(r"[+-]\d{2}:\d{2}$", t) else t + "Z"
        try:
            time = dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
        except ValueError:
            time = None
    return (
        a if is_int(a) and -(2**63) <= a < 2**63 else None,
        float(amt) if (is_int(amt) or isinstance(amt, float)) else None,
        time,
        obj.get("location") if isinstance(obj.get("location"), str) else None,
        obj.get("transaction_method") if isinstance(obj.get("transaction_method"), str) else None,
        c if is_int(c) and -(2**31) <= c < 2**31 else None,
    )


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads, min_size=1, max_size=60))
def test_parse_matches_field_rules(spark, objs):
    texts = [json.dumps(o) for o in objs]
    df = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)],
                               "kafka_partition int, msg_offset bigint, payload string")
    got = {r["msg_offset"]: r for r in parse_messages(df).collect()}
    for i, obj in enumerate(objs):
        r = got[i]
        assert r["is_object"]
        want = expected(obj)
        t = r["transaction_time"]
        t = t.astimezone(dt.timezone.utc) if t is not None else None
        have = (r["account_id"], r["transaction_amount"], t, r["location"], r["transaction_method"],
                r["user_transactions_last_24h"])
        assert have[0] == want[0] and have[3:] == want[3:], (texts[i], have, want)
        assert (have[1] is None) == (want[1] is None) and (have[1] is None or abs(have[1] - want[1]) <= 1e-6 * max(1, abs(want[1])))
        assert (have[2] is None) == (want[2] is None) and (have[2] is None or have[2] == want[2]), (texts[i], have, want)
