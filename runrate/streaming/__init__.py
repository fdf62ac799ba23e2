"""Structured Streaming jobs. None uses a watermark, so late ledger entries are never dropped."""
