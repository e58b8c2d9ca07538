"""Structured Streaming jobs with restartable keyed sinks.

Every job reads its feed with ``readStream`` and a declared schema, and writes
each micro-batch through ``foreachBatch`` into a keyed table (see
``lmframe.sources.keyed``).  Exactly-once effect comes from three parts:
the stream's checkpoint records which input files each micro-batch read; the
sink logs every micro-batch id it has applied and skips a replayed one; and
the upsert itself is idempotent, so a batch applied again after a crash
changes nothing.
"""
