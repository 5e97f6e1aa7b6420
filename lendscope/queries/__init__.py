"""Built-in queries over a directory of lender tables. Each takes ``(spark, data_dir)``.

Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and return the job's
output. To write the results elsewhere, call the job in ``plans`` or ``streaming`` with your own paths.
"""
