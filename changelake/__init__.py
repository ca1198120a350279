"""changelake: change-data-capture analytics on Spark.

Change messages from keyed tables (inserts, partial updates and deletes) are
decoded, routed and landed as append-only change logs; the logs are staged,
checked, and folded back into current state, history and reports.  Every job
is a Spark DataFrame plan; only small metadata (schema texts, a row count)
ever reaches the driver.
"""

__version__ = "0.1.0"
