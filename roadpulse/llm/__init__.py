"""Operators of a training-data pipeline: near-duplicate joins, tokenising,
secret scans, fingerprints, packing, filters, scoring, search and sharding.

Each module holds one operator with its general interface and the report
``(spark, base_dir) -> DataFrame`` that applies it to a whole table."""
