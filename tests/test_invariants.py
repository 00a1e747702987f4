"""Laws the models promise, checked on the tables with nulls and repeated keys."""

import datetime as dt

from pyspark.sql import functions as F

from paylake.operators import customers, ingest
from paylake.plans import payments
from paylake.sources.tables import read_table

OPEN_END = dt.datetime(9999, 12, 31)


def test_history_intervals_chain_and_end_in_the_profile(spark, odd):
    silver = customers.silver_payments(read_table(spark, odd, "bronze_payments"))
    history = customers.customer_risk_history(silver).collect()
    profile = {r.customer_hash: r for r in customers.customer_risk_profile(silver).collect()}
    by_sender = {}
    for row in history:
        by_sender.setdefault(row.customer_hash, []).append(row)
    assert by_sender.keys() == profile.keys()
    for sender, rows in by_sender.items():
        rows.sort(key=lambda r: r.valid_from)
        assert rows[0].valid_from == profile[sender].valid_from
        for before, after in zip(rows, rows[1:]):
            assert before.valid_to == after.valid_from and before.risk_tier != after.risk_tier
            assert not before.is_current
        last = rows[-1]
        assert last.is_current and last.valid_to.replace(tzinfo=None) == OPEN_END
        assert last.risk_tier == profile[sender].risk_tier


def test_fact_joins_keep_every_silver_row_once(spark, odd):
    silver = payments.silver_payments(spark, odd).count()
    assert payments.fact_transactions(spark, odd).count() == silver
    history_facts = payments.fact_transactions_history(spark, odd)
    assert history_facts.count() == silver
    assert history_facts.select("transaction_id").distinct().count() == silver


def test_accepted_plus_rejected_is_the_input(spark, odd):
    for feed, stage in (("payment_feed", ingest.stage_payments), ("price_feed", ingest.stage_prices)):
        log = read_table(spark, odd, feed)
        staged = stage(log)
        accepted, rejected = ingest.outcome_counts(staged)
        assert accepted + rejected == log.count()
        positions = staged.select("partition", "offset").distinct().count()
        assert positions == log.select("partition", "offset").distinct().count()


def test_no_raw_national_id_in_any_payment_output(spark, odd):
    raw_ids = [r[0] for r in payments.decode_payments(spark, odd)
               .where(F.col("sender_national_id").rlike("^[0-9]{13}$"))
               .select("sender_national_id").distinct().limit(50).collect()]
    assert raw_ids
    for name in ("bronze_transactions", "quarantine_records", "mask_pii"):
        out = getattr(payments, name)(spark, odd)
        text = F.concat_ws("|", *[F.col(c).cast("string") for c in out.columns])
        hits = out.where(text.rlike("|".join(raw_ids)))
        assert hits.count() == 0, name
