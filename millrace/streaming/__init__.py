"""Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame from any source, processes the data that arrived since its last run,
and returns its table. Every write is keyed by batch ID and reads only the state before that batch,
so replaying a batch after a failure is idempotent. No watermarks are used, so late data is
never dropped.
"""
