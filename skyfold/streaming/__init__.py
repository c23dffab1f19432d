"""Structured Streaming jobs over landing folders.

Sources are folders that files land in (Parquet files of landing rows). Jobs
run with ``Trigger.AvailableNow`` by default -- process what has landed, then
stop -- and keep their progress in a checkpoint folder, so running a job again
after a stop continues where it ended, without loss or repeats.

Append-only outputs use Spark's file sink, whose metadata log makes each
micro-batch's files visible exactly once. Outputs that revise earlier rows
(running counts, repaired legs, monthly costs) append revisions per
micro-batch through :class:`~skyfold.plans.commits.CommitLog`, which ignores a
replayed micro-batch, and are read back as the latest revision per key.
"""
