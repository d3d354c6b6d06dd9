"""Reusable relational operators.

* ``grouping`` - grouped counts, ordering and distributed top-k.
* ``grids`` - heat-map label grids with zero cells, generated in parallel.
* ``ranking`` - rank and cumulative share of a top-n.
* ``evaluation`` - confusion counts, binary metrics, classification report.
* ``samples`` - first receipts, retention, gauges, counters, histogram,
  intensities, box plots and the performance report of host samples.
* ``points`` - aligning long-form metric points and reporting on them.
* ``quantiles`` - exact quantiles per group from sketch brackets.
* ``lookup`` - attaching per-key tables with a checked broadcast.
"""
