"""Structured Streaming jobs. All jobs resume from their checkpoint and accept arbitrarily late rows."""
