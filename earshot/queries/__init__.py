"""Jobs and reports, each exposed as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Each function reads the raw tables in ``data_dir`` and runs all required upstream steps. Jobs that
persist or export data write to a new directory under ``spark.checkpoint.dir``; to manage your own
store, call ``earshot.plans`` and ``earshot.streaming`` or use the command line.

Queries with a fully determined result have a reference implementation in ``sql/<name>.sql``, which
the tests compare them against.
"""
