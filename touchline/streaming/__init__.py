"""Structured Streaming jobs.

Loads and responses can arrive arbitrarily late and must still be processed, so no stream uses a watermark.
Every write is labelled with its micro-batch ID, so replaying a batch after a restart is idempotent.
"""
