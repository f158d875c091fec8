"""orderlake: order analytics and partitioned, versioned order tables on Apache Spark.

The package is organised by what a module holds:

- ``functions``  column expressions: exact money rounding, UTC dates, quality rules.
- ``sources``    readers of the raw order tables, ingest and schema guards,
                 seeded generators, JSON drop parsing, partitioned Parquet storage.
- ``operators``  DataFrame-to-DataFrame reports, quality checks and transforms.
- ``plans``      multi-step jobs: the versioned order table, commit/file log
                 analytics, the order lifecycle and the registered report jobs.
- ``streaming``  Structured Streaming jobs over landing order rows.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
