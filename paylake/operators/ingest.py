"""Decode, validate, mask and route feed messages (Bronze ingestion).

All steps are projections and filters on the message envelope, so Spark runs
them as one narrow, whole-stage-compiled stage per input partition with no
shuffle; the JSON payload is parsed once per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.masking import LAKE_SALT, hash_national_id, mask_account
from paylake.functions.timeparse import parse_instant, parse_iso_date, utc_date, utc_iso_text
from paylake.functions.wire import decode_wire, raw_text
from paylake.schemas import PAYMENT_COLUMNS, PAYMENT_WIRE, PRICE_WIRE

PAYMENT_FIELDS = [f.name for f in PAYMENT_WIRE.fields]
PRICE_FIELDS = [f.name for f in PRICE_WIRE.fields]
PII_FIELDS = ("sender_national_id", "sender_account", "receiver_account")


# ---------------------------------------------------------------- decoding

#: Tells whether a staged message was one whole JSON object.
DECODABLE = "is_object"


def decode_messages(feed: DataFrame, schema, keep: tuple[str, ...] = ("partition", "offset"),
                    verdict: str | None = None) -> DataFrame:
    """Envelope rows to their position, raw text and typed wire fields."""
    staged = feed.select(*keep, raw_text(F.col("value")).alias("raw_text"))
    return decode_wire(staged, "raw_text", schema, list(keep), verdict)


def decode_payments(feed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Every payment message with its raw text and the ten typed fields."""
    return decode_messages(feed, PAYMENT_WIRE, keep)


def decode_prices(feed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Every price message with its raw text and the ten typed fields."""
    return decode_messages(feed, PRICE_WIRE, keep)


# -------------------------------------------------------------- validation

def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose failure condition holds, else null."""
    chain = None
    for reason, failed in rules:
        chain = F.when(failed, F.lit(reason)) if chain is None else chain.when(failed, F.lit(reason))
    return chain


def _non_finite(col: Column) -> Column:
    return F.isnan(col) | (F.abs(col) == float("inf"))


def payment_rules(event_ts: Column | None = None) -> list[tuple[str, Column]]:
    """Ordered payment rules: (reason, failure condition); the first failure wins.

    ``event_ts`` is the parsed event time where a frame has it already.
    """
    parsed = parse_instant(F.col("event_timestamp")) if event_ts is None else event_ts
    c = F.col
    rules = [(f"missing {name}", c(name).isNull()) for name in PAYMENT_FIELDS[:5]]
    rules.append(("amount_thb must be positive", c("amount_thb") <= 0))
    rules += [(f"missing {name}", c(name).isNull())
              for name in ("merchant_category", "channel", "event_timestamp", "is_anomaly")]
    rules.append(("invalid event_timestamp", parsed.isNull()))
    rules.append(("amount_thb must be finite", _non_finite(c("amount_thb"))))
    return rules


def price_rules() -> list[tuple[str, Column]]:
    """Ordered price rules: (reason, failure condition); the first failure wins."""
    c = F.col
    rules = [(f"missing {name}", c(name).isNull())
             for name in ("ticker", "trade_date", "open", "high", "low", "close", "volume", "is_correction")]
    rules.append(("invalid trade_date", parse_iso_date(c("trade_date")).isNull()))
    rules.append(("invalid ingested_at", parse_instant(c("ingested_at")).isNull()))
    rules.append(("price must be finite",
                  _non_finite(c("open")) | _non_finite(c("high")) | _non_finite(c("low")) | _non_finite(c("close"))))
    return rules


def required_fields(rules: list[tuple[str, Column]]) -> list[str]:
    """The fields that a message must have, by its feed's rules."""
    return [reason.removeprefix("missing ") for reason, _ in rules if reason.startswith("missing ")]


def _judged(decoded: DataFrame, derived: list[Column]) -> DataFrame:
    """Add derived columns through a one-row generator, so that each is computed
    once per message even when a filter on it is pushed below later projections."""
    return decoded.select("*", F.inline(F.array(F.struct(*derived))))


def with_payment_reason(decoded: DataFrame, lifted: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rejection_reason`` and the parsed ``event_ts``; rules whose reason is ``lifted`` don't apply."""
    rules = [(reason, failed) for reason, failed in payment_rules(F.col("event_ts")) if reason not in lifted]
    timed = _judged(decoded, [parse_instant(F.col("event_timestamp")).alias("event_ts")])  # parsed once for the rules and the row
    return _judged(timed, [_first_failure(rules).alias("rejection_reason")]).select(*decoded.columns, "rejection_reason", "event_ts")


def with_price_reason(decoded: DataFrame) -> DataFrame:
    """Add ``rejection_reason``."""
    return _judged(decoded, [_first_failure(price_rules()).alias("rejection_reason")])


def validate_payments(feed: DataFrame) -> DataFrame:
    """Position of each payment message and its first failed rule (null if none)."""
    return with_payment_reason(decode_payments(feed)).select("partition", "offset", "rejection_reason")


def validate_prices(feed: DataFrame) -> DataFrame:
    """Position of each price message and its first failed rule (null if none)."""
    return with_price_reason(decode_prices(feed)).select("partition", "offset", "rejection_reason")


# ------------------------------------------------------------------ masking

def masked_pii_columns(salt: str = LAKE_SALT) -> list[Column]:
    return [hash_national_id(F.col("sender_national_id"), salt).alias("sender_national_id_hash"),
            mask_account(F.col("sender_account")).alias("sender_account_masked"),
            mask_account(F.col("receiver_account")).alias("receiver_account_masked")]


def mask_pii(feed: DataFrame, salt: str = LAKE_SALT) -> DataFrame:
    """Hash the national id and mask both accounts of every payment message."""
    return decode_payments(feed).select("partition", "offset", *masked_pii_columns(salt))


# ---------------------------------------------------------------- Bronze rows

def bronze_payment_rows(staged: DataFrame, run_id: Column | str, batch_time: Column,
                        salt: str = LAKE_SALT, masked: bool = False) -> DataFrame:
    """Accepted, decoded payments (with partition/offset) to Bronze rows.

    With ``masked``, the national id and the accounts are hashed and masked
    already, as in quarantined records, and stay as they are.
    """
    pii = ([F.col(field).alias(name) for field, name in zip(PII_FIELDS, PAYMENT_COLUMNS[1:4])] if masked
           else masked_pii_columns(salt))
    run = F.lit(run_id) if isinstance(run_id, str) else run_id
    event_ts = F.col("event_ts") if "event_ts" in staged.columns else parse_instant(F.col("event_timestamp"))
    return staged.select(
        F.col("transaction_id"), *pii,
        F.col("amount_thb"), F.col("merchant_category"), F.col("channel"),
        event_ts.alias("event_timestamp"), F.col("is_anomaly"), F.col("anomaly_type"),
        batch_time.cast("timestamp").alias("ingestion_timestamp"), run.alias("pipeline_run_id"),
        F.lit(True).alias("is_pii_masked"), utc_date(event_ts).alias("event_date"),
        F.col("partition").cast("int").alias("source_partition"),
        F.col("offset").cast("long").alias("source_offset"))


def price_bar_columns() -> list[Column]:
    """The ten typed Bronze bar columns of a decoded price message."""
    return [F.col("ticker"), parse_iso_date(F.col("trade_date")).alias("trade_date"),
            F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("volume"),
            parse_instant(F.col("ingested_at")).alias("ingested_at"), F.col("is_correction"),
            parse_iso_date(F.col("correction_for_date")).alias("correction_for_date")]


def bronze_price_rows(staged: DataFrame, lineage: bool = True) -> DataFrame:
    """Accepted, decoded prices (with partition/offset) to typed Bronze bars."""
    cols = price_bar_columns()
    if lineage:
        cols += [F.col("partition").cast("int").alias("source_partition"),
                 F.col("offset").cast("long").alias("source_offset")]
    return staged.select(*cols)


def feed_bars(staged: DataFrame) -> DataFrame:
    """Typed bars that keep the broker timestamp, partition and offset, which
    order re-deliveries and corrections of the same key."""
    return staged.select(*price_bar_columns(), F.col("timestamp"),
                         F.col("partition").cast("int").alias("partition"),
                         F.col("offset").cast("long").alias("offset"))


LINEAGE = ("topic", "partition", "offset", "timestamp")


def stage_payments(feed: DataFrame) -> DataFrame:
    """Decode and judge payment messages, keeping envelope lineage."""
    return with_payment_reason(decode_messages(feed, PAYMENT_WIRE, LINEAGE, DECODABLE))


def stage_prices(feed: DataFrame) -> DataFrame:
    """Decode and judge price messages, keeping envelope lineage."""
    return with_price_reason(decode_messages(feed, PRICE_WIRE, LINEAGE, DECODABLE))


# --------------------------------------------------------------- quarantine

def _digest_record(salt: str) -> Column:
    text = F.col("raw_text")
    return F.to_json(F.struct(F.sha2(F.concat(F.lit(salt), text), 256).alias("raw_sha256"),
                              F.length(text).alias("raw_length")))


def redacted_record(fields: list[str], salt: str = LAKE_SALT,
                    redact: bool = True) -> Column:
    """What a quarantine row keeps of a message, with personal data removed.

    A message that decodes to a JSON object keeps its decoded wire fields, the
    national id hashed and the accounts masked. Any other payload keeps only a
    salted digest and its length, since unparsed text may hold anything.
    ``redact=False`` stores the raw text as received.
    """
    if not redact:
        return F.col("raw_text")
    masked = {"sender_national_id": hash_national_id(F.col("sender_national_id"), salt),
              "sender_account": mask_account(F.col("sender_account")),
              "receiver_account": mask_account(F.col("receiver_account"))}
    body = F.to_json(F.struct(*[masked.get(f, F.col(f)).alias(f) for f in fields]),
                     {"ignoreNullFields": "false"})
    return F.when(F.col(DECODABLE), body).otherwise(_digest_record(salt))


def quarantine_rows(staged: DataFrame, fields: list[str], run_id: Column | str, batch_time: Column,
                    salt: str = LAKE_SALT, redact: bool = True) -> DataFrame:
    """Rejected staged messages as quarantine rows."""
    run = F.lit(run_id) if isinstance(run_id, str) else run_id
    return staged.where(F.col("rejection_reason").isNotNull()).select(
        redacted_record(fields, salt, redact).alias("original_record"),
        F.col("rejection_reason"), batch_time.cast("timestamp").alias("rejected_at"),
        run.alias("pipeline_run_id"), F.col("topic").alias("source_topic"),
        F.col("partition").cast("int").alias("source_partition"),
        F.col("offset").cast("long").alias("source_offset"))


def quarantine_payments(staged: DataFrame, run_id, batch_time: Column, salt: str = LAKE_SALT,
                        redact: bool = True) -> DataFrame:
    return quarantine_rows(staged, PAYMENT_FIELDS, run_id, batch_time, salt, redact)


def quarantine_prices(staged: DataFrame, run_id, batch_time: Column, salt: str = LAKE_SALT) -> DataFrame:
    # Price messages carry no personal data; the decoded fields are kept as sent.
    return quarantine_rows(staged, PRICE_FIELDS, run_id, batch_time, salt, redact=True)


def quarantine_dataframe(records: DataFrame, reason: str, topic: str, run_id: str,
                         batch_time: Column) -> DataFrame:
    """Arbitrary rows as quarantine rows: each row as one JSON object under ``reason``."""
    return records.select(
        F.to_json(F.struct(*[F.col(c) for c in records.columns]), {"ignoreNullFields": "false"})
        .alias("original_record"),
        F.lit(reason).alias("rejection_reason"), batch_time.cast("timestamp").alias("rejected_at"),
        F.lit(run_id).alias("pipeline_run_id"), F.lit(topic).alias("source_topic"))


# ---------------------------------------------------------------- encoding

def encode_messages(rows: DataFrame, topic: str, fields: list[Column], key: Column | None = None) -> DataFrame:
    """Rows as messages of a topic: optional UTF-8 key, JSON object value.

    ``fields`` are the named columns of the JSON object; nulls are written as
    JSON null. The result can be written to a Kafka sink or stored as a log.
    """
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    key_col = F.encode(key.cast("string"), "UTF-8") if key is not None else F.lit(None).cast("binary")
    return rows.select(F.lit(topic).alias("topic"), key_col.alias("key"), F.encode(value, "UTF-8").alias("value"))


def encode_price_messages(bars: DataFrame, topic: str = "equity_prices") -> DataFrame:
    """Stored bars as price-topic messages (null key, JSON value).

    Dates are written YYYY-MM-DD and ``ingested_at`` as ISO-8601 with a UTC
    offset and microseconds, so decoding the messages gives the bars back.
    """
    fields = [F.col("ticker"), F.date_format("trade_date", "yyyy-MM-dd").alias("trade_date"),
              F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("volume"),
              utc_iso_text(F.col("ingested_at")).alias("ingested_at"), F.col("is_correction"),
              F.date_format("correction_for_date", "yyyy-MM-dd").alias("correction_for_date")]
    return encode_messages(bars, topic, fields).select("topic", "key", "value")


def outcome_counts(staged: DataFrame) -> tuple[int, int]:
    """(accepted, rejected) message counts of a staged batch, in one job."""
    counts = {r[0]: r[1] for r in staged.groupBy(F.col("rejection_reason").isNull()).count().collect()}
    return counts.get(True, 0), counts.get(False, 0)
