"""DuckDB SQL stating what the volume and freshness monitors return."""

from paylake.plans.payments_sql import _PROFILE

_VOLUME = _PROFILE + """,
volume AS (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS dt, count(*) AS row_count FROM facts GROUP BY 1
)"""


def _scored(source: str, partition: str, cols: str) -> str:
    return f"""
scored AS (
  SELECT {cols},
    count(row_count) OVER w AS n, sum(row_count::HUGEINT) OVER w AS s,
    sum((row_count * row_count)::HUGEINT) OVER w AS q,
    avg(row_count::DOUBLE) OVER w AS baseline_mean, stddev_samp(row_count::DOUBLE) OVER w AS sd,
    min(row_count) OVER w AS lo, max(row_count) OVER w AS hi
  FROM {source}
  WINDOW w AS (PARTITION BY {partition} ORDER BY dt ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
),
judged AS (
  SELECT *, CASE WHEN n < 2 THEN 'insufficient_history' WHEN lo = hi THEN 'zero_variance' ELSE 'ok' END AS status
  FROM scored
)"""


_SERIES_SELECT = """
  dt AS current_date, row_count AS current_value, n::INTEGER AS baseline_n, baseline_mean,
  CASE WHEN n >= 2 THEN sd END AS baseline_std,
  CASE WHEN status = 'ok' THEN (row_count - baseline_mean) / sd END AS z,
  coalesce(status = 'ok' AND (n * row_count - s) * (n * row_count - s) * (n - 1) > 4 * n * (n * q - s * s),
           false) AS is_anomalous,
  status"""

DAILY_VOLUME = "WITH " + _VOLUME + " SELECT * FROM volume"

WEEKDAY_HISTORY = "WITH " + _VOLUME + """
SELECT dt, row_count FROM volume
WHERE dt <= DATE '2026-02-14' AND dayofweek(dt) = dayofweek(DATE '2026-02-14')
ORDER BY dt DESC LIMIT 14"""

VOLUME_ANOMALY_SERIES = "WITH " + _VOLUME + "," + _scored("volume", "dayofweek(dt)", "dt, row_count") + \
    " SELECT " + _SERIES_SELECT + " FROM judged"

VOLUME_ANOMALY_LATEST = "WITH " + _VOLUME + """,
hist AS (SELECT dt, row_count FROM volume
         WHERE dt <= DATE '2026-02-14' AND dayofweek(dt) = dayofweek(DATE '2026-02-14')
         ORDER BY dt DESC LIMIT 14),""" + _scored("hist", "1", "dt, row_count") + """
SELECT DATE '2026-02-14' AS as_of, """ + _SERIES_SELECT + """
FROM judged ORDER BY dt DESC LIMIT 1"""

VOLUME_ANOMALY_SEGMENTS = "WITH " + _PROFILE + """,
volume AS (
  SELECT channel, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS dt, count(*) AS row_count
  FROM facts GROUP BY 1, 2
),""" + _scored("volume", "channel, dayofweek(dt)", "channel, dt, row_count") + \
    " SELECT channel, " + _SERIES_SELECT + " FROM judged"

FRESHNESS_CHECK = """
WITH newest AS (SELECT max(ingestion_timestamp) AS newest_ingestion FROM bronze_payments),
m AS (
  SELECT TIMESTAMPTZ '2026-03-01 06:00:00+00' AS as_of, newest_ingestion,
         (epoch_us(TIMESTAMPTZ '2026-03-01 06:00:00+00') - epoch_us(newest_ingestion)) / 60000000.0 AS minutes_since
  FROM newest
)
SELECT as_of, newest_ingestion, minutes_since,
       newest_ingestion IS NULL OR minutes_since > 10 AS is_stale,
       CASE WHEN newest_ingestion IS NOT NULL AND minutes_since > 10
            THEN 'ALERT: Bronze ingestion inactive for ' || CAST(round_even(minutes_since, 0) AS BIGINT) || ' minutes'
       END AS message
FROM m"""
