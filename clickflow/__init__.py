"""clickflow: clickstream sessions and bot detection as Spark DataFrame jobs.

The package is organised by role:

* ``clickflow.functions`` - column expressions (time arithmetic, ids, message decoding).
* ``clickflow.sources`` - readers and writers: typed tables, CSV export lines, topics, alert tables.
* ``clickflow.operators`` - DataFrame -> DataFrame transformations (sessions, product runs,
  reports, detection rules, alert merging).
* ``clickflow.streaming`` - the same transformations run as Structured Streaming queries.
* ``clickflow.plans`` - whole jobs of ``(spark, data_dir)`` that read the tables and return results.
"""

__version__ = "0.1.0"
