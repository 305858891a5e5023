"""Structured Streaming: brokers, subscriptions, scorers and incrementally maintained tables."""
