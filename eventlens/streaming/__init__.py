"""Structured Streaming forms of the jobs.

Rankings use Spark's stateful window aggregation in append mode, so each
window's counts are emitted once, when the watermark passes its end; a
``foreachBatch`` step ranks the windows closed in that micro-batch with the
batch top-N operator and overwrites that batch's output folder, which makes a
replayed batch idempotent.  Sequence detectors keep per-key state with
``applyInPandasWithState`` and event-time timeouts.
"""
