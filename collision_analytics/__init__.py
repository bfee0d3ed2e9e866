"""Spark analytics over road-crash record extracts.

The library loads six related crash tables (units, persons, charges,
damages, licence restrictions and licence endorsements), types them by
their declared layouts, and answers analytical questions about them as
lazy Spark DataFrame plans.  The subpackages are:

``sources``    loaders, CSV scan and sink, quarantine of unreadable rows
``functions``  column expressions: numeric text, text normalisation, VINs
``operators``  reusable plan pieces: pair counts, ranks, top-k, semi joins
``plans``      the analyses, audits and profiles, the report job
``streaming``  Structured Streaming versions of the ingest and report jobs
``jobs``       one ``(spark, tables_dir)`` entry point per query
"""

__version__ = "0.1.0"
