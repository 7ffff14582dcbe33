"""Batch jobs.

A job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that publish output also
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Where a result can be
expressed in SQL, a ``.sql`` file of the same name next to the job holds the equivalent query; tests compare the two.
"""
