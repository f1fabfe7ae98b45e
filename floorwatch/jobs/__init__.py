"""Ready-to-run jobs over a folder of floor tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds ``status_codes``,
``known_lines``, ``stored_events`` and ``line_events_raw`` as Parquet.  Jobs that
write use a fresh warehouse under the session's checkpoint folder.
"""
