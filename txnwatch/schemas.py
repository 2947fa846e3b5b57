"""Table and wire schemas."""

from pyspark.sql import types as T

# Fields of one payment as the senders write it, in wire order.
WIRE_FIELDS = [
    "account_id",
    "transaction_amount",
    "transaction_time",
    "location",
    "transaction_method",
    "user_transactions_last_24h",
]

# The four model features, in the order the classifier takes them.
FEATURES = [
    "transaction_amount",
    "transaction_hour",
    "account_age",
    "user_transactions_last_24h",
]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("payload", T.StringType()),
    ]
)

MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("signup_time", T.TimestampType()),
    ]
)

# Stored scored table, in table order.
STORED_COLUMNS = [
    "transaction_id",
    "account_id",
    "transaction_amount",
    "transaction_time",
    "location",
    "transaction_method",
    "account_age",
    "transaction_hour",
    "user_transactions_last_24h",
    "is_fraud",
]

STORED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("transaction_time", T.TimestampType()),
        T.StructField("location", T.StringType()),
        T.StructField("transaction_method", T.StringType()),
        T.StructField("account_age", T.IntegerType()),
        T.StructField("transaction_hour", T.IntegerType()),
        T.StructField("user_transactions_last_24h", T.IntegerType()),
        T.StructField("is_fraud", T.BooleanType()),
    ]
)

TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("transaction_hour", T.IntegerType()),
        T.StructField("account_age", T.IntegerType()),
        T.StructField("user_transactions_last_24h", T.IntegerType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)
