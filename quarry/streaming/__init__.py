"""Structured Streaming jobs.

Every stream writes through ``foreachBatch`` with an idempotent write keyed by
the micro-batch id (a batch folder overwritten on replay) or an idempotent
merge, and records its progress in a checkpoint folder, so a stream stopped at
any point and restarted gives the same final result with nothing lost or
written twice.  Late rows are never dropped: no watermark discards state
because the per-batch results are merged, not kept in streaming state.
"""
