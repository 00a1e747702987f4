"""Wire and table schemas of the payment and price feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names of the two feeds.
PAYMENT_TOPIC = "instant_payments"
PRICE_TOPIC = "equity_prices"

# Columns of a message log row as a Kafka source returns it.
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The ten fields of a payment message; every field may be absent or null.
PAYMENT_WIRE = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("sender_national_id", T.StringType()),
    T.StructField("sender_account", T.StringType()),
    T.StructField("receiver_account", T.StringType()),
    T.StructField("amount_thb", T.DoubleType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("anomaly_type", T.StringType()),
])

# The ten fields of a daily price message.
PRICE_WIRE = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ingested_at", T.StringType()),
    T.StructField("is_correction", T.BooleanType()),
    T.StructField("correction_for_date", T.StringType()),
])


_TYPES = {"string": T.StringType, "double": T.DoubleType, "bigint": T.LongType, "int": T.IntegerType,
          "boolean": T.BooleanType, "timestamp": T.TimestampType, "date": T.DateType}


def _fields(spec: str, not_null: set[str] | None = None, nullable: set[str] | None = None) -> T.StructType:
    """Build a schema from 'name type, ...' text with explicit nullability."""
    out = []
    for item in spec.split(","):
        name, type_name = item.split()
        if nullable is not None:
            is_null = name in nullable
        else:
            is_null = name not in (not_null or set())
        out.append(T.StructField(name, _TYPES[type_name](), is_null))
    return T.StructType(out)


BRONZE_PAYMENTS = _fields(
    "transaction_id string, sender_national_id_hash string, sender_account_masked string, "
    "receiver_account_masked string, amount_thb double, merchant_category string, channel string, "
    "event_timestamp timestamp, is_anomaly boolean, anomaly_type string, ingestion_timestamp timestamp, "
    "pipeline_run_id string, is_pii_masked boolean, event_date date, source_partition int, "
    "source_offset bigint",
    nullable={"anomaly_type"})

BRONZE_PRICES = _fields(
    "ticker string, trade_date date, open double, high double, low double, close double, "
    "volume bigint, ingested_at timestamp, is_correction boolean, correction_for_date date",
    nullable={"correction_for_date"})

QUARANTINE = _fields(
    "original_record string, rejection_reason string, rejected_at timestamp, pipeline_run_id string, "
    "source_topic string, source_partition int, source_offset bigint",
    nullable={"source_partition", "source_offset"})

PAYMENT_COLUMNS = [f.name for f in BRONZE_PAYMENTS.fields]
PRICE_COLUMNS = [f.name for f in BRONZE_PRICES.fields]
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE.fields]

# Silver payments drop the masking flag and the topic position.
SILVER_PAYMENT_COLUMNS = [c for c in PAYMENT_COLUMNS
                          if c not in ("is_pii_masked", "source_partition", "source_offset")]
SILVER_PRICE_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "ingested_at"]

# Declared Bronze tables: name -> (schema, partition column or None).
BRONZE_TABLES = {
    "payments": (BRONZE_PAYMENTS, "event_date"),
    "prices": (BRONZE_PRICES, "trade_date"),
    "quarantine": (QUARANTINE, None),
}


def as_nullable(schema: T.StructType) -> T.StructType:
    """The same columns with every field nullable (how stored rows may arrive)."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
