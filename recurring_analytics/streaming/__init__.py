"""Structured Streaming versions of the incremental marts.

Tables are read as file streams in stored (arrival) order. Aggregating
streams keep their running totals in the checkpoint's state store with no
watermark, so events of any lateness are added to the month they belong to.
The result table is partitioned by month; each micro-batch replaces only the
months it touched, with their complete current rows taken from the state,
so a late event rewrites its own month and a replayed batch after a restart
writes the same partitions again. State and output hold one row per
customer month, not per event.
"""
