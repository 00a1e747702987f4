"""DuckDB SQL stating what the Silver, customer, quality and fraud queries return.

Each constant reads the input tables as views named after them and is used by
the tests as an independent statement of the expected rows.
"""

_SILVER = """
silver AS (
  SELECT transaction_id, sender_national_id_hash, sender_account_masked, receiver_account_masked,
         amount_thb, merchant_category, channel, event_timestamp, is_anomaly, anomaly_type,
         ingestion_timestamp, pipeline_run_id, event_date
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                  ORDER BY ingestion_timestamp DESC, source_offset DESC, source_partition DESC) AS rn
        FROM bronze_payments)
  WHERE rn = 1 AND is_pii_masked
)"""

_PROFILE = _SILVER + """,
stats AS (
  SELECT sender_national_id_hash, avg(amount_thb) AS avg_amount_thb, count(*) AS transaction_count,
         min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
         sum(TRY_CAST(amount_thb AS DECIMAL(20,2))) AS sum_cents
  FROM silver GROUP BY sender_national_id_hash
),
profile AS (
  SELECT sender_national_id_hash AS customer_hash,
         CASE WHEN sum_cents >= 5000 * transaction_count AND transaction_count >= 100 THEN 'HIGH'
              WHEN sum_cents >= 2000 * transaction_count OR transaction_count >= 50 THEN 'MEDIUM'
              ELSE 'LOW' END AS risk_tier,
         first_seen AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
  FROM stats
),
facts AS (
  SELECT s.*, p.risk_tier
  FROM silver s JOIN profile p
    ON s.sender_national_id_hash = p.customer_hash
   AND s.event_timestamp >= p.valid_from
   AND s.event_timestamp <= CAST(p.valid_to AS TIMESTAMP) AT TIME ZONE 'UTC'
)"""

SILVER_PAYMENTS = "WITH " + _SILVER + " SELECT * FROM silver"

CUSTOMER_STATS = "WITH " + _PROFILE + """
SELECT sender_national_id_hash, avg_amount_thb, transaction_count, first_seen, last_seen FROM stats"""

CUSTOMER_RISK_PROFILE = "WITH " + _PROFILE + " SELECT * FROM profile"

FACT_TRANSACTIONS = "WITH " + _PROFILE + " SELECT * FROM facts"

RISK_TIER_COUNTS = "WITH " + _PROFILE + """,
tiers(risk_tier, pos) AS (VALUES ('HIGH', 0), ('MEDIUM', 1), ('LOW', 2)),
s AS (SELECT risk_tier, count(*) AS n FROM profile GROUP BY risk_tier),
f AS (SELECT risk_tier, count(*) AS n FROM facts GROUP BY risk_tier)
SELECT t.risk_tier, coalesce(s.n, 0) AS senders, coalesce(f.n, 0) AS payments,
       coalesce(s.n, 0) / nullif((SELECT count(*) FROM profile), 0)::DOUBLE AS sender_share
FROM tiers t LEFT JOIN s USING (risk_tier) LEFT JOIN f USING (risk_tier) ORDER BY t.pos"""

_HISTORY = _PROFILE + """,
points AS (
  SELECT sender_national_id_hash AS customer_hash, event_timestamp AS t, count(*) AS n,
         coalesce(sum(TRY_CAST(amount_thb AS DECIMAL(20,2))), 0) AS s
  FROM silver GROUP BY 1, 2
),
running AS (
  SELECT customer_hash, t,
         sum(n) OVER (PARTITION BY customer_hash ORDER BY t) AS cn,
         sum(s) OVER (PARTITION BY customer_hash ORDER BY t) AS cs
  FROM points
),
tiered AS (
  SELECT customer_hash, t,
         CASE WHEN cs >= 5000 * cn AND cn >= 100 THEN 'HIGH'
              WHEN cs >= 2000 * cn OR cn >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
  FROM running
),
changes AS (
  SELECT customer_hash, t, risk_tier,
         lag(risk_tier) OVER (PARTITION BY customer_hash ORDER BY t) AS prev_tier
  FROM tiered
),
history AS (
  SELECT customer_hash, risk_tier, t AS valid_from,
         coalesce(lead(t) OVER (PARTITION BY customer_hash ORDER BY t),
                  TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to,
         lead(t) OVER (PARTITION BY customer_hash ORDER BY t) IS NULL AS is_current
  FROM changes WHERE prev_tier IS NULL OR prev_tier <> risk_tier
)"""

CUSTOMER_RISK_HISTORY = "WITH " + _HISTORY + " SELECT * FROM history"

RISK_TIER_TRANSITIONS = "WITH " + _HISTORY + """,
ordered AS (
  SELECT customer_hash, valid_from AS changed_at,
         lag(risk_tier) OVER (PARTITION BY customer_hash ORDER BY valid_from) AS from_tier,
         risk_tier AS to_tier
  FROM history
)
SELECT * FROM ordered WHERE from_tier IS NOT NULL"""

FACT_TRANSACTIONS_HISTORY = "WITH " + _HISTORY + """
SELECT s.*, h.risk_tier
FROM silver s JOIN history h
  ON s.sender_national_id_hash = h.customer_hash
 AND s.event_timestamp >= h.valid_from AND s.event_timestamp < h.valid_to"""

QUALITY_CHECKS = """
SELECT count(*) AS row_count,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_ids,
       count(*) - (count(DISTINCT transaction_id)
                   + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END)) AS duplicate_transaction_ids,
       count(*) FILTER (WHERE NOT is_pii_masked) AS unmasked_rows,
       count(*) FILTER (WHERE isnan(amount_thb) OR amount_thb < 1.0 OR amount_thb > 999999.0) AS amount_out_of_range,
       count(*) FILTER (WHERE merchant_category IS NOT NULL AND merchant_category NOT IN
                        ('retail', 'food', 'transport', 'utility', 'healthcare', 'education')) AS invalid_categories
FROM bronze_payments"""

DUPLICATE_PAYMENTS_REPORT = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
            ORDER BY ingestion_timestamp DESC, source_offset DESC, source_partition DESC) AS rn
  FROM bronze_payments WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, count(*) AS copies,
       count(*) - count(DISTINCT (source_partition, source_offset)) AS replayed_copies,
       count(DISTINCT amount_thb) AS distinct_amounts,
       min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion,
       bool_or(is_pii_masked) FILTER (WHERE rn = 1) AS latest_is_masked
FROM ranked GROUP BY transaction_id HAVING count(*) > 1"""

EVENT_DATE_MISMATCHES = """
SELECT source_partition, source_offset, ingestion_timestamp, transaction_id, event_timestamp, event_date,
       CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS utc_date
FROM bronze_payments
WHERE event_date IS DISTINCT FROM CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)"""

ANOMALY_LABEL_SUMMARY = "WITH " + _SILVER + """
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS dt, count(*) AS events,
       count(*) FILTER (WHERE is_anomaly) AS anomalies,
       (count(*) FILTER (WHERE is_anomaly))::DOUBLE / count(*) AS anomaly_share,
       count(*) FILTER (WHERE anomaly_type = 'velocity_burst') AS velocity_burst,
       count(*) FILTER (WHERE anomaly_type = 'amount_spike') AS amount_spike,
       count(*) FILTER (WHERE anomaly_type = 'dormant_spike') AS dormant_spike
FROM silver GROUP BY 1"""

_FEATURES = _SILVER + """,
feat AS (
  SELECT transaction_id, sender_national_id_hash, event_timestamp, amount_thb, is_anomaly, anomaly_type,
    count(*) OVER (PARTITION BY sender_national_id_hash ORDER BY event_timestamp
                   RANGE BETWEEN INTERVAL 90 SECOND PRECEDING AND CURRENT ROW) AS payments_in_window,
    count(*) OVER (PARTITION BY sender_national_id_hash ORDER BY event_timestamp
                   RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW) AS payments_60s,
    (SELECT count(DISTINCT r.receiver_account_masked) FROM silver r
      WHERE r.sender_national_id_hash = s.sender_national_id_hash
        AND r.event_timestamp BETWEEN s.event_timestamp - INTERVAL 90 SECOND AND s.event_timestamp)
      AS receivers_in_window,
    (SELECT count(*) FROM silver r
      WHERE r.sender_national_id_hash = s.sender_national_id_hash
        AND r.event_timestamp >= s.event_timestamp - INTERVAL 60 SECOND - INTERVAL 24 HOUR
        AND r.event_timestamp < s.event_timestamp - INTERVAL 60 SECOND) AS payments_prior_24h,
    (SELECT count(*) FROM silver r WHERE r.sender_national_id_hash = s.sender_national_id_hash
        AND r.event_timestamp < s.event_timestamp) AS prior_count,
    (SELECT sum(TRY_CAST(r.amount_thb AS DECIMAL(20,2))) FROM silver r
      WHERE r.sender_national_id_hash = s.sender_national_id_hash
        AND r.event_timestamp < s.event_timestamp) AS prior_sum,
    (SELECT avg(r.amount_thb) FROM silver r WHERE r.sender_national_id_hash = s.sender_national_id_hash
        AND r.event_timestamp < s.event_timestamp) AS prior_mean
  FROM silver s
),
flags AS (
  SELECT *, payments_in_window >= 8 AND receivers_in_window >= 2 AS velocity_burst,
         coalesce(prior_count >= 1 AND TRY_CAST(amount_thb AS DECIMAL(20,2)) * prior_count >= 40 * prior_sum,
                  false) AS amount_spike,
         payments_60s >= 15 AND payments_prior_24h <= 2 AS dormant_spike
  FROM feat
)"""

FRAUD_VELOCITY_BURST = "WITH " + _FEATURES + """
SELECT transaction_id, sender_national_id_hash, event_timestamp, payments_in_window, receivers_in_window,
       is_anomaly AS is_labelled
FROM flags WHERE velocity_burst"""

FRAUD_AMOUNT_SPIKE = "WITH " + _FEATURES + """
SELECT transaction_id, sender_national_id_hash, event_timestamp, amount_thb, prior_count,
       prior_mean, amount_thb / prior_mean AS ratio, is_anomaly AS is_labelled
FROM flags WHERE amount_spike"""

FRAUD_DORMANT_SPIKE = "WITH " + _FEATURES + """
SELECT transaction_id, sender_national_id_hash, event_timestamp, payments_60s, payments_prior_24h,
       is_anomaly AS is_labelled
FROM flags WHERE dormant_spike"""

FRAUD_SIGNALS = "WITH " + _FEATURES + """
SELECT transaction_id, sender_national_id_hash, event_timestamp, velocity_burst, amount_spike, dormant_spike,
       velocity_burst OR amount_spike OR dormant_spike AS any_signal, is_anomaly, anomaly_type
FROM flags"""

DETECTOR_LABEL_AGREEMENT = "WITH " + _FEATURES + """,
long_form AS (
  SELECT 'velocity_burst' AS detector, 0 AS pos, velocity_burst AS flag, anomaly_type FROM flags
  UNION ALL SELECT 'amount_spike', 1, amount_spike, anomaly_type FROM flags
  UNION ALL SELECT 'dormant_spike', 2, dormant_spike, anomaly_type FROM flags
)
SELECT detector, count(*) FILTER (WHERE flag) AS flagged,
       count(*) FILTER (WHERE anomaly_type = detector) AS labelled,
       count(*) FILTER (WHERE flag AND anomaly_type = detector) AS "both",
       (count(*) FILTER (WHERE flag AND anomaly_type = detector))::DOUBLE
         / nullif(count(*) FILTER (WHERE flag), 0) AS "precision",
       (count(*) FILTER (WHERE flag AND anomaly_type = detector))::DOUBLE
         / nullif(count(*) FILTER (WHERE anomaly_type = detector), 0) AS recall
FROM long_form GROUP BY detector, pos ORDER BY pos"""

BUSINESS_DAY_SUMMARY = "WITH " + _SILVER + """
SELECT CAST(event_timestamp AT TIME ZONE 'Asia/Bangkok' AS DATE) AS business_date, channel,
       CASE WHEN merchant_category IN ('retail', 'food', 'transport', 'utility', 'healthcare', 'education')
            THEN merchant_category ELSE 'other' END AS category,
       count(*) AS payments, count(DISTINCT sender_national_id_hash) AS payers, sum(amount_thb) AS total_thb,
       sum(amount_thb) / nullif(sum(sum(amount_thb)) OVER (PARTITION BY business_date), 0) AS day_share
FROM silver GROUP BY 1, 2, 3"""
