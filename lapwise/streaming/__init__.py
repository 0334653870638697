"""Structured Streaming jobs: passing log, running metrics, record dedup, registry and live board.

Each stream writes every micro-batch into its own ``batch_id=N`` folder,
overwriting it on a retry, so a retried batch changes nothing; the query's
checkpoint holds the source offsets and any aggregation state, so a stopped
stream resumes where it left off.  Final results are views over those
folders (latest version per key).
"""
