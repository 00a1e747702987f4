"""paylake: Spark jobs for an instant-payment and daily equity-price lake.

The package turns raw message logs (a Kafka-shaped envelope of key, value,
topic, partition, offset and broker timestamp) into typed, masked Bronze
tables, builds Silver and Gold models on top of them, and runs quality,
freshness, volume and fraud checks. Every operator is a function from
DataFrames to a DataFrame so the same code serves batch jobs and the
``foreachBatch`` handlers of the streaming ingesters.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
