"""tallyhouse: a sales warehouse built as Spark DataFrame jobs.

The library ingests raw sales extracts, reference files and landed XML service
responses, validates them against the warehouse rules, maintains a star schema
(three keyed dimensions and an append-only fact table), ranks cities and
salesmen by exact-decimal revenue and keeps a queryable history of those
rankings.  Everything is expressed with built-in Spark SQL functions so that
Catalyst can prune columns, push filters into the parquet scans and plan the
shuffles.

Layout:

* ``functions``  column expressions (parsing, money, dates, JSON).
* ``sources``    readers for the raw tables, CSV, XML and JDBC.
* ``operators``  reusable table operators: version collapsing, upserts,
                 integrity checks, distributed ranking, stored tables.
* ``plans``      the warehouse jobs and reports built from those operators.
* ``streaming``  Structured Streaming variants of the loads.
* ``jobs``       entry points taking ``(spark, source_folder)``.
"""

__version__ = "0.1.0"
