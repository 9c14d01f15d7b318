"""eventlens: event-time analytics on shop clickstreams, access logs, logins and orders.

Every operator is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst can push filters into scans, prune columns and plan
partial aggregation.  The ``plans`` package holds one function per named query,
each taking ``(spark, data_dir)``; ``streaming`` holds the continuous forms.
"""

__version__ = "0.1.0"
