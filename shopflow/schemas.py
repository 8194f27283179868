"""Schemas of the shop's record shapes.

The shapes disagree on column order, so every reader states its schema
instead of relying on inference (which would also cost a pass over the data).
"""

from pyspark.sql import types as T

# Generated transaction file: the generator's column order.
GENERATED_COLUMNS = ["transaction_id", "user_id", "timestamp", "amount", "product_id", "category"]

# Stream messages and the catalog text table: the same six fields, another order.
TRANSACTION_COLUMNS = ["transaction_id", "user_id", "product_id", "category", "amount", "timestamp"]

TRANSACTION = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Columns of a message source (the same as Spark's Kafka source).
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Payments for the similarity search.
PAYMENT_FIELDS = ["transaction_id", "amount", "payment_method", "location"]

# Customer transactions to be released.
PRIVACY = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("is_fraud", T.LongType()),
    ]
)

# The dashboard's 17-column export, by position.  The export's own header is
# damaged, so the names here are ours: the numeric column is the amount, the
# normal/fraudulent label is the status, and nine fields have no known meaning.
EXPORT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "amount",
    "transaction_time",
    "payment_method",
    "location",
    "status",
] + [f"extra_{i}" for i in range(1, 10)]

EXPORT_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
