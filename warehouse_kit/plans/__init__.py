"""The warehouse's jobs, one function per job.

Each job takes a ``SparkSession`` and the folder holding the raw feed tables
(``<name>.parquet``) and returns a lazy DataFrame. Jobs that write get their
own database and folder (``warehouse_kit.workspace``).
"""
