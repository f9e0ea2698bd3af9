"""Incremental versions of the main jobs with Structured Streaming.

Every stream keeps its progress in a checkpoint folder. Ingest writes with Spark's
file sink, the others through ``foreachBatch`` into a batch log (see
:mod:`ledgerlens.streaming.sinks`), so a job can be stopped and started again at
any time: it resumes from the last committed batch, and a batch that is replayed
after a failure replaces nothing and is counted once.

Aggregating streams keep running totals in Spark's state store and emit, per
batch, the new totals of the keys that changed ("update" mode); the sink
stores those as upserts, and reading the table takes the latest value per key.
No watermark is set: late rows must still update their month or day, and the
state is bounded by the number of keys the result has anyway.
"""
