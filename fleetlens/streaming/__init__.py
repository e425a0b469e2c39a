"""Structured Streaming twins of the batch reports and the bucketed keyed state they share."""
