"""Ready-made jobs over a folder of tables: each takes ``(spark, root)``.

``root`` holds one Parquet table per name (``<root>/<name>.parquet``).
"""
