"""Structured Streaming versions of the load jobs.

Landed quote files are read as a file stream with the declared feed schema.
Each micro-batch is handled in ``foreachBatch``: its raw lines are kept in a
per-epoch folder (so a delivery batch split over several micro-batches is still
cleaned whole), the touched delivery batches are cleaned, and the result is
merged into month-partitioned tables. Merges keep each row's delivery lineage
(fetch time, batch id), so the newest delivery wins whatever the order of
arrival, and re-running an epoch after a restart rewrites the same folders with
the same content. No watermark is used: late corrections of old trading days
must still apply.
"""
