"""CRM and marketing analytics as Spark DataFrame jobs.

The package cleans and deduplicates contact records, classifies call
outcomes and lead sources, builds suppressed email, SMS and postal
audiences, measures the days property files spend in each workflow stage,
maintains the contact / campaign / touch tables through idempotent keyed
merges, and computes campaign reports and attribution models.

Layout:

* ``functions`` - ``Column -> Column`` cleaners and rule classifiers.
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks
  (skew-tolerant top-per-key, bucketed sequencing, keyed merges, funnels).
* ``sources`` - declared schemas, table readers and committed writers.
* ``plans`` - the end-to-end jobs, one function per report or table.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
