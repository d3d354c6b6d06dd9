"""End-to-end jobs.  Each ``*_job`` function takes ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``.  Jobs that
write put their output below the session's ``spark.checkpoint.dir``.

* ``dashboard`` - admission loading, the six dashboard results, the batch
  program, previews and admissions parsed from export lines.
* ``heatmaps`` - the four heat maps.
* ``cohorts`` - cohort counts, the cohort report and count-file export.
* ``count_files`` - merging and decoding count files, rankings, stand-in
  predictions and counting from raw export lines.
* ``aid_model`` - features, split, the eligibility forest and its evaluation.
* ``telemetry`` - the monitoring reports and dashboard data.

Each module also holds DuckDB SQL stating the expected result of its jobs,
used by the tests.
"""
