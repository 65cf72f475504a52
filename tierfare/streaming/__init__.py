"""Structured Streaming versions of the monthly counts, for files that arrive during the month.

Each query reads a landing folder of Parquet files with the file source
(one file per trigger, oldest first), keeps its progress and state in a
checkpoint folder, and writes results through foreachBatch into versioned
outputs keyed by batch id, so a batch replayed after a restart writes the
same result again instead of adding to it.
"""
