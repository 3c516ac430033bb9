"""Checkpointed file-stream ingestion: each new file is processed once and upserted per micro-batch.

Every stream reads a folder of Parquet files with a declared schema and
processes micro-batches with ``foreachBatch``. Batches are upserted into
keyed histories whose rows carry a version (file time and name, or request
time and id), so replaying a batch after a failure changes nothing and files
may arrive in any order. Consumed files are archived or deleted only on
request, by Spark's own clean-up after the batch commits.
"""
