"""tidelog: keyed event-log analytics on Spark.

Composable DataFrame operators and end-to-end jobs for append-only record logs
(Kafka-style topics or their Parquet exports): word counts, latest-value tables,
group counts that retract when a key changes value, running balances,
changelog output and replay-safe indexing of JSON change feeds. Every operator
is a plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so Catalyst plans it and the same code runs in batch and, where stated, in
Structured Streaming.
"""

from tidelog.session import checkpoint_root, new_run_dir

__all__ = ["checkpoint_root", "new_run_dir"]
