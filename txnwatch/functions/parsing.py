"""Permissive parsing of JSON payment payloads, entirely JVM-side.

The payload is read once with ``from_json``, as the first of two elements of a JSON array.  Text that is
not exactly one object gives no such pair.  Numeric fields use Spark's own
typed conversion, which nulls only the mistyped field (a quoted number, a
float where an integer is expected).  ``location`` and ``transaction_method``
are read as VARIANT so that only genuine JSON strings are kept; a number or an
object in their place becomes null instead of its JSON text.
``transaction_time`` is kept only in the ISO forms the senders use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payload fields as read by from_json; the two free-text fields stay VARIANT
# until their JSON type has been checked.
_READ_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("transaction_time", T.StringType()),
        T.StructField("location", T.VariantType()),
        T.StructField("transaction_method", T.VariantType()),
        T.StructField("user_transactions_last_24h", T.IntegerType()),
    ]
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}

# 'yyyy-MM-dd HH:mm:ss', or with 'T', an optional fraction and an optional zone.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_wire_time(text: Column) -> Column:
    """Timestamp from the senders' text form; zone-less text is UTC, other forms are null."""
    zoned = F.when(text.rlike(_ZONE_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIME_PATTERN), zoned.try_cast("timestamp"))


def _json_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def read_payload(payload: Column) -> Column:
    """The payload and an empty object as an array; select it as its own column and pass it to ``typed_fields``.

    Keeping the parse in one column lets Spark evaluate it once per row.
    """
    return F.from_json(F.concat(F.lit("["), payload, F.lit(",{}]")), T.ArrayType(_READ_SCHEMA), _JSON_OPTIONS)


def parse_payload(payload: Column) -> Column:
    """Struct of the six typed payment fields plus ``is_object``, in one expression.

    ``is_object`` is true when the payload is a JSON object.  For anything else
    (null, empty, truncated, not JSON, a top-level array) all six fields are null.
    """
    return typed_fields(read_payload(payload))


def typed_fields(pair: Column) -> Column:
    """Typed payment fields from a ``read_payload`` array (see ``parse_payload``)."""
    raw = F.get(pair, F.lit(0))
    is_object = F.coalesce((F.size(pair) == 2) & raw.isNotNull(), F.lit(False))
    fields = {
        "account_id": raw["account_id"],
        "transaction_amount": raw["transaction_amount"],
        "transaction_time": parse_wire_time(raw["transaction_time"]),
        "location": _json_string(raw["location"]),
        "transaction_method": _json_string(raw["transaction_method"]),
        "user_transactions_last_24h": raw["user_transactions_last_24h"],
    }
    return F.struct(
        *(F.when(is_object, field).alias(name) for name, field in fields.items()),
        is_object.alias("is_object"),
    )
