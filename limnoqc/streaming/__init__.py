"""Structured Streaming jobs that incrementally update QC findings as results arrive.

Results can arrive up to 18 months late and must still be processed, so no job uses a watermark.
Small state is kept in Spark's state store. State that grows with the results is kept in Parquet
tables partitioned by quarter. Each micro-batch looks up the affected keys, runs them through the
same operators as the batch jobs, and writes only the rows for those keys.
"""
