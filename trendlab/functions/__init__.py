"""Column expressions: dates, text clean-up, hashing and JSON documents.

All are built from Spark's own functions, so they run inside whole-stage
code generation on the executors.
"""
