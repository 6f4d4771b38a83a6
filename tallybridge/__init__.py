"""Financial planning and analysis on Spark.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations,
``sources`` reads and writes tables, and ``plans``, ``streaming`` and ``models`` compose them into
runnable jobs.
"""

__version__ = "0.1.0"
