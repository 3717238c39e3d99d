"""costline: job-costing, receivables, overhead and sales analytics on Spark.

The package is a set of pure DataFrame functions:

* ``costline.sources``   - table specs (columns, types, keys, enums, relationships),
  typed reading of the raw extracts and snapshot writing.
* ``costline.functions`` - column expressions: exact decimal ratios, month and week
  buckets, title case, avatar colours.
* ``costline.plans``     - the reports (job margins, payments, overhead, sales funnel,
  marketing, labor, notes) and the nightly refresh.
* ``costline.operators`` - table maintenance: validated loads, constraint checks,
  idempotent inserts, keyed updates and merges, cascading deletes, relabelling,
  schema evolution, profile provisioning, deal grouping and lead scoring.
* ``costline.streaming`` - Structured Streaming versions of the incremental jobs.
* ``costline.runs``      - one function per named job, taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
