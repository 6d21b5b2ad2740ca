"""Jobs: each reads the given tables, composes operators and returns a DataFrame.

Job functions take ``(spark, data_dir, ...)`` where ``data_dir`` holds one Parquet table per input
(``ga_events``, ``calendar_days``, ``brief_replies``, ``lookup_requests``).
"""
