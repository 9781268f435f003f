"""lexitrace: learning-trace analytics for spaced-repetition practice logs on Spark.

The library turns a raw vocabulary-practice log into learning and forgetting
features, joins them to language and calendar dimensions, and summarises them
by language, language family, weekday and hour.  Every step is a Spark
DataFrame transformation, so the same code runs on a laptop and on a cluster.

Layout:

- ``sources``    readers for the raw tables, CSV uploads, the calendar, and
                 the versioned table store used for every stored output
- ``functions``  column expressions: per-row features and lexeme parsing
- ``operators``  reusable DataFrame operators: staging, dimension joins,
                 scaling, skew-safe series windows, quality checks
- ``plans``      the analyses built from the operators: marts, reports,
                 audits, grammar views, the refresh job, models
- ``streaming``  Structured Streaming versions of the upload loader and
                 running aggregates
- ``jobs``       one entry point per analysis, taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
