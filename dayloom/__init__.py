"""dayloom: customer ETL, warehouse loading, rollback and pipeline monitoring on Spark.

The package is a set of plain functions:

* ``functions``  - ``Column -> Column`` rules (email validation, money rounding, label maps).
* ``operators``  - ``DataFrame -> DataFrame`` transformations (clean, enrich, upsert, parse logs...).
* ``sources``    - readers, writers and snapshot storage for zones and warehouse tables.
* ``plans``      - jobs that bind tables to operators and write their outputs.
* ``streaming``  - Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
