"""Structured Streaming jobs.

Each job takes ``(spark, data_dir, output_dir)``, processes all available files, and returns its output table. When
rerun with the same ``output_dir``, it resumes from its checkpoint. Pass a ``Pace`` with a trigger interval
as ``pace`` to keep it running.

Messages can arrive weeks late and device clocks can be off by years, so no job uses a watermark to drop late data.
Results are independent of arrival order, batch size and restarts. Two patterns ensure this:

* Minima and maxima are unaffected by duplicates, so they use streaming aggregations and upsert the changed keys.
* Counts require deduplication. Spark's streaming deduplication would keep every ``seq`` in state indefinitely, so these
  jobs deduplicate against a ledger table. Each micro-batch reads only the weeks and ``seq`` range it covers.
"""
