"""Named queries: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the event tables as ``<name>.parquet``.
The DataFrame-level building blocks live in ``eventlens.operators`` and
``eventlens.sources``; these functions wire them to the tables.
"""
