"""cabflow: batch ELT for monthly taxi-trip files on Apache Spark.

Monthly Parquet trip files are loaded into a RAW table with row-level
lineage, refined into Bronze (incremental by file), Silver (standardized,
rule-checked and deduplicated, with a full audit of every row) and a Gold
star schema, and guarded by data-quality checks between layers.

Subpackages:

* ``functions``  -- Column-level helpers (conforming codes, rounding, keys, time parts).
* ``sources``    -- Reading files by column name, lineage, seeds, sinks.
* ``operators``  -- Generic DataFrame operators (rule classification, skew-safe
  ranking, dimensions, size-checked broadcast joins, checks, profiles).
* ``plans``      -- The taxi pipeline composed from the operators, and its reports.
* ``streaming``  -- Structured Streaming ingest and continuously updated summaries.
"""

__version__ = "0.1.0"
