"""End-to-end jobs over a folder of tables, each ``(spark, data_dir, ...) -> DataFrame``.

``warehouse`` builds the wide report, ``reconcile`` compares the two copies, ``gaps`` finds missing dates,
``schedule`` handles business days and run windows, ``feed_quality`` checks the feed, ``audit`` runs one
audit and writes its files, and ``backfill`` replays every logged audit.
"""
