"""Review and campaign analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` and
``learning`` provide DataFrame transformations, ``plans`` and ``streaming`` contain the jobs that keep a
store up to date, and ``queries`` runs any of them directly against a directory of input tables.
"""

__version__ = "0.3.0"
