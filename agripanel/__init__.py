"""Spark-native analytics for yearly agricultural panel data.

The library turns a statistics-office bulk export of crop figures (area, item,
measure, year, value) into clean long and wide tables, profiles and ranks them,
flags and trims outliers, trains and compares regression models, and scores
what-if production scenarios in bulk.  Every step is a Spark DataFrame job, so
the same code runs on a laptop and on a cluster.

Sub-packages:

* ``sources``    -- declared schemas, readers and CSV round trips.
* ``functions``  -- column expressions and distributed quantiles.
* ``operators``  -- DataFrame-to-DataFrame building blocks.
* ``plans``      -- complete jobs that read the source tables from a folder.
* ``streaming``  -- incremental ingestion, upserts and scoring.
"""

__version__ = "0.1.0"
