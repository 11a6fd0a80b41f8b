"""Named jobs over a folder of Parquet tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the tables it
needs from ``tables_dir`` and applies the operators with their default parameters.
Where a job's result can also be stated in SQL, the module holds that statement as a
constant named after what it computes (``<JOB>_SQL``); it reads the tables as views
named after them and serves as an independent check of the Spark job.
"""
