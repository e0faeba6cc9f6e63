"""Structured Streaming jobs that keep results current as input files arrive.

Each job reads its table as a file stream, keeps per-key state in Spark's
state store (aggregates, de-duplication), and folds every micro-batch into a
stored result table from ``foreachBatch``. Progress and state live in a
checkpoint folder, so a restarted job resumes where it stopped; a retried
batch rewrites the same table version, so no row is lost or counted twice.
"""
