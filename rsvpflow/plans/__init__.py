"""Jobs over a folder of the workload's tables.

Every function here takes a Spark session and the folder that holds the
tables (``rsvp_log.parquet``, ``archive_lines.parquet``, ...) and returns the
job's result as a DataFrame.
"""
