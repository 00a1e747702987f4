"""Run the payment and price streams together in one session."""

from __future__ import annotations

import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paylake.sources.lake import Lake
from paylake.streaming.payments import PaymentStream
from paylake.streaming.prices import PriceStream

POLL_SECONDS = 1


def run_both(spark: SparkSession, lake: Lake, payment_source: DataFrame, price_source: DataFrame,
             checkpoint_root: str, trigger: dict | None = None, timeout_seconds: float | None = None) -> None:
    """Start both streams with their own checkpoints and run until either stops.

    When one stream ends or fails the other is stopped too; a failure is
    re-raised so the job ends in failure. Streams still running after
    ``timeout_seconds`` are stopped, and TimeoutError tells that not all was read.
    """
    queries: list[StreamingQuery] = [
        PaymentStream(lake).start(payment_source, f"{checkpoint_root}/payments", trigger, name=None),
        PriceStream(lake).start(price_source, f"{checkpoint_root}/prices", trigger, name=None),
    ]
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    finite = bool(trigger and trigger.get("availableNow"))
    try:
        # Only these two queries count: others of the session may have ended before.
        while (any if finite else all)(q.isActive for q in queries) and not any(q.exception() for q in queries):
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"the streams were still running after {timeout_seconds} seconds")
            running = next((q for q in queries if q.isActive), None)
            if running is not None:
                running.awaitTermination(POLL_SECONDS)
    except StreamingQueryException as error:
        raise RuntimeError(f"stream failed: {error}") from error
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    errors = [q.exception() for q in queries if q.exception() is not None]
    if errors:
        raise RuntimeError(f"stream failed: {errors[0]}")
