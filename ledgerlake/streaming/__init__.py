"""Incremental table updates from streaming sources.

Late data must never be dropped, so there are no watermarks. Jobs that produce a table keep their
state in warehouse tables. Each micro-batch is reduced and then applied with an order-independent,
idempotent merge. Results therefore do not depend on batch boundaries, and an interrupted batch can
safely be replayed after a restart.

The change feed needs the previous version of each bar, which it keeps in Spark's state store.
"""
