"""Jobs: the model tables, refreshes, extraction, loading, stage checks and reports.

Each module offers DataFrame-level functions and jobs ``name(spark, source_dir)``
that read the sync, call, stage and log tables from a folder.
"""
