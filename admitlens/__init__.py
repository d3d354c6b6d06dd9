"""Admissions and resource-telemetry analytics on Spark.

The package reads hospital admission exports, cohort count files and host
resource samples, and computes the dashboard aggregates, cohort rankings, the
financial-aid eligibility model and the performance reports built on them.
Every operator is a function from DataFrames to a DataFrame (or a Column), so
the work stays in Spark's optimizer and runs distributed.

Sub-packages:

* ``functions`` - column expressions: strict parsing, key packing, labels,
  formatting, keyed hashing.
* ``sources`` - readers and writers: admission tables, raw export lines,
  cohort count files, telemetry.
* ``operators`` - reusable relational building blocks: grouping, label grids,
  top-n ranking, evaluation counts, sample retention and statistics.
* ``plans`` - the end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - incremental jobs on Structured Streaming.
"""

__version__ = "0.1.0"
