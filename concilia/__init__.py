"""Reconcile two copies of a daily regulatory fund report on Spark.

The report (format 523, daily investment-fund figures) is held twice: in a
warehouse star that stores one value per row, and on an open-data feed that
publishes the same report as JSON records of strings.  This package builds the
wide report from the star, types and validates the feed, compares the two
copies by row counts and row identity, finds missing dates in every fund's
history and works out business-day windows for each audit run.

Every operator is a function from DataFrames (or Columns) to a DataFrame (or
Column); nothing collects table data to the driver.  ``concilia.plans`` holds
the end-to-end jobs, each taking ``(spark, data_dir, ...)``.
"""

__version__ = "0.2.0"
