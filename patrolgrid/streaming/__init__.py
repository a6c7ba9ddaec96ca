"""Structured Streaming jobs. Each reads a file stream, processes every
micro-batch in ``foreachBatch`` with writes keyed by the batch id (so a replayed
batch rewrites identical output), keeps a checkpoint of processed files, and runs
with ``availableNow`` so it processes all input and stops."""
