"""Structured Streaming ingesters for the payment and price topics."""
