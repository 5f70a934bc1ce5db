"""Jobs for the quality-control programme.

Each module defines DataFrame transformations, followed by the named queries: functions that take
`(spark, data_dir)`, read the source tables in `data_dir` and apply those transformations.
"""
