"""skyledger: flight-data engineering on Apache Spark.

The package turns landed flight-data feeds (reference-data API pages, schedule
responses, weather responses, saved flight-tracker pages, a flight-status
message feed and monthly delay-cause statistics) into typed, deduplicated and
integrity-checked tables, and derives delay analytics from them.

Layout:

* ``functions``  - column expressions (JSON field access, text clean-up, time).
* ``sources``    - readers and writers: Parquet tables, CSV, JSON pages, HTML.
* ``operators``  - reusable DataFrame operators (dedup, ids, checks, merges).
* ``plans``      - the jobs, one function per job taking ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
