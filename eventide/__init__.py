"""eventide: Spark jobs that turn broker event streams into reliable analytics tables.

The package decodes JSON messages from three shop topics (activity logs, sales,
order-status changes) into typed rows, counts activity in event-time windows
with late-data handling, keeps the newest row per key, merges results into
keyed tables, refreshes daily models fully or by date range, audits tables
before publishing them, compares table versions and tracks order lifecycles.

Everything is expressed with DataFrames so Catalyst can prune, push down and
pick join strategies; the same operators run on batch and streaming input.
"""

__all__ = ["schemas"]
