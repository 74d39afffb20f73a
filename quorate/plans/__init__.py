"""End-to-end jobs over a folder of landed tables.

Each job function takes ``(spark, folder)`` where ``folder`` holds the landed
Parquet tables (``feed_lines.parquet``, ``feed_responses.parquet``, ...), and
returns the job's result DataFrame without collecting it.
"""

