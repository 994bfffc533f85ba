"""Structured Streaming jobs.

Each job reads rows as they arrive (any batch boundaries, any order), applies
the same operators as the batch jobs inside ``foreachBatch`` and writes
results keyed by the micro-batch id, so a restart from the checkpoint that
replays a batch overwrites that batch's output instead of adding to it.
"""
