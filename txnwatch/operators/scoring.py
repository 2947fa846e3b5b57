"""The scoring path: parse -> enrich -> features -> verdict -> stored row.

Every step is a DataFrame transform, so the same code runs on a batch table
and on each streaming micro-batch.  The scorer is any function that adds a
boolean ``is_fraud`` column from the four features: the fixed rule below, or
a fitted Spark ML model (see ``txnwatch.plans.training.model_scorer``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.functions import features as fx
from txnwatch.functions.parsing import read_payload, typed_fields
from txnwatch.operators.joins import DEFAULT_BROADCAST_ROWS, join_dimension
from txnwatch.schemas import STORED_COLUMNS, WIRE_FIELDS
from txnwatch.session import utc_timestamp

Scorer = Callable[[DataFrame], DataFrame]

PARSED_COLUMNS = ["kafka_partition", "msg_offset", *WIRE_FIELDS]


def parse_messages(messages: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message with the six typed payment fields.

    ``keep`` names message columns to carry along (for example ``payload``),
    and ``is_object`` marks payloads that are JSON objects.

    The payload is parsed once, in its own projection, and the typed fields
    come out of a one-element ``inline``.  Filters on parsed fields (the join
    key, a time window) then stay above the parse instead of being pushed
    below it, where they would parse every payload again.
    """
    others = [c for c in keep if c != "payload"]
    raw = messages.select("kafka_partition", "msg_offset", "payload", *others,
                          read_payload(F.col("payload")).alias("_raw"))
    fields = raw.select(
        "kafka_partition", "msg_offset", *keep,
        F.inline(F.array(typed_fields(F.col("_raw")))),
    )
    return fields.select("kafka_partition", "msg_offset", *keep, *WIRE_FIELDS, "is_object")


def enrich_accounts(parsed: DataFrame, accounts: DataFrame, *,
                    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                    accounts_rows: int | None = None) -> DataFrame:
    """Inner equi-join on account_id, adding signup_time.

    Null and unknown accounts drop out; an account id present k times in the
    dimension gives k rows.
    """
    dim = accounts.select("account_id", "signup_time").where(F.col("account_id").isNotNull())
    joined = join_dimension(parsed, dim, "account_id", max_broadcast_rows=max_broadcast_rows,
                            dim_rows=accounts_rows)
    return joined.select(*parsed.columns, "signup_time")


def add_features(enriched: DataFrame, as_of) -> DataFrame:
    """Add transaction_hour (UTC) and account_age (fractional days to ``as_of``)."""
    as_of_col: Column = utc_timestamp(as_of)
    return enriched.withColumns(
        {
            "transaction_hour": fx.utc_hour(F.col("transaction_time")),
            "account_age": fx.account_age_days(F.col("signup_time"), as_of_col),
        }
    )


def rule_scorer(threshold: int = 5) -> Scorer:
    """The fixed scorer: is_fraud = user_transactions_last_24h >= threshold (null stays null)."""

    def score(df: DataFrame) -> DataFrame:
        return df.withColumn("is_fraud", fx.fraud_rule(F.col("user_transactions_last_24h"), threshold))

    return score


def score_transactions(enriched: DataFrame, as_of, scorer: Scorer | None = None) -> DataFrame:
    """Features plus verdict for every enriched row; no row is dropped or added."""
    return (scorer or rule_scorer())(add_features(enriched, as_of))


def score_parsed(parsed: DataFrame, accounts: DataFrame, as_of, *, scorer: Scorer | None = None,
                 max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                 accounts_rows: int | None = None) -> DataFrame:
    """Parsed messages to stored rows without ids.

    The message key (kafka_partition, msg_offset) and signup_time stay on the
    rows so that ids can be numbered deterministically; ``number_scored_messages``
    drops them.
    """
    payment = parsed.select(*PARSED_COLUMNS)
    enriched = enrich_accounts(payment, accounts, max_broadcast_rows=max_broadcast_rows,
                               accounts_rows=accounts_rows)
    scored = score_transactions(enriched, as_of, scorer)
    return scored.select(
        "kafka_partition",
        "msg_offset",
        "signup_time",
        *[
            fx.stored_account_age(F.col("account_age")).alias("account_age") if c == "account_age" else F.col(c)
            for c in STORED_COLUMNS
            if c != "transaction_id"
        ],
    )


def score_messages(messages: DataFrame, accounts: DataFrame, as_of, *, scorer: Scorer | None = None,
                   max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                   accounts_rows: int | None = None) -> DataFrame:
    """Messages to stored rows without ids (see ``score_parsed``)."""
    return score_parsed(parse_messages(messages), accounts, as_of, scorer=scorer,
                        max_broadcast_rows=max_broadcast_rows, accounts_rows=accounts_rows)


def rejected_parsed(parsed: DataFrame, accounts: DataFrame, *,
                    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                    accounts_rows: int | None = None) -> DataFrame:
    """Quarantine rows from messages parsed with ``keep=("payload",)``.

    reason is the first that applies: 'unparseable' (null payload or not a
    JSON object), 'null_account' (the account id did not parse to an
    integer), 'unknown_account' (no account row has that id).  Together with
    the scored rows every message is accounted for once.  One left join to the
    distinct account keys, which are broadcast only after counting them.
    """
    keys = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct().withColumn("is_known", F.lit(True))
    joined = join_dimension(parsed.select("kafka_partition", "msg_offset", "payload", "account_id", "is_object"), keys, "account_id",
                            how="left", max_broadcast_rows=max_broadcast_rows, dim_rows=accounts_rows)
    reason = (F.when(~F.col("is_object"), "unparseable").when(F.col("account_id").isNull(), "null_account")
              .when(F.col("is_known").isNull(), "unknown_account"))
    return joined.select("kafka_partition", "msg_offset", reason.alias("reason"), "payload").where("reason is not null")


def rejected_messages(messages: DataFrame, accounts: DataFrame, **kwargs) -> DataFrame:
    """Messages that yield no stored row, with the first reason that applies (see ``rejected_parsed``)."""
    return rejected_parsed(parse_messages(messages, keep=("payload",)), accounts, **kwargs)
