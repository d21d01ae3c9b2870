"""Incremental KPIs over append-only streams of source rows.

Each stream keeps a keyed aggregate in Spark's state store (recovered from its
checkpoint) and writes the keys changed by every micro-batch to a change log
(see :mod:`sellerkpi.streaming.changelog`). The current KPI is a batch query
over the latest version of every key, combined with the static tables it needs.
"""
