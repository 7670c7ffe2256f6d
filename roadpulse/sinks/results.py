"""Encodings of published results: what a consumer of a results topic reads.

* Unique-visitor rows as JSON keyed by product id, for the bucketed job's
  results topic.  The object holds ``productId, uvCount, windowEnd,
  windowStart``, in alphabetical order as the topic's messages carry them.
* Unique-visitor rows as one text line each, for the dense job's unkeyed
  topic and its console output:
  ``ProductUVResult{productId='p', uv=1, windowStart=0, windowEnd=3600000}``.
* Any result row as a JSON object of its columns, keyed by one of them (the
  per-vehicle speed statistics).
* Console lines with a label, ``label> text``.

All encoders are column expressions, so they run inside whole-stage code
generation and work on batch and streaming frames alike.  Keys and values
are strings; the Kafka sink writes them as UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def uv_json(results: DataFrame, product: str = "product_id", uv: str = "uv_count",
            start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Adds ``key`` (the product id) and ``value`` (the JSON object)."""
    payload = F.struct(F.col(product).alias("productId"), F.col(uv).alias("uvCount"),
                       F.col(end).alias("windowEnd"), F.col(start).alias("windowStart"))
    return results.withColumns({"key": F.col(product),
                                "value": F.to_json(payload, {"ignoreNullFields": "false"})})


def uv_text(results: DataFrame, product: str = "product_id", uv: str = "uv",
            start: str = "window_start", end: str = "window_end") -> DataFrame:
    """``value``: one ``ProductUVResult{...}`` line per row (no key)."""
    line = F.format_string("ProductUVResult{productId='%s', uv=%d, windowStart=%d, windowEnd=%d}",
                           F.coalesce(F.col(product), F.lit("null")), F.col(uv),
                           F.col(start), F.col(end))
    return results.select(line.alias("value"))


def row_json(results: DataFrame, key: str) -> DataFrame:
    """``key, value``: each row as a JSON object of all its columns (nulls
    kept as JSON null), keyed by column ``key``."""
    payload = F.struct(*[F.col(c) for c in results.columns])
    return results.select(F.col(key).cast("string").alias("key"),
                          F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def labelled(lines: DataFrame, label: str, text: str = "value") -> DataFrame:
    """``value``: ``label> text``, as a labelled console print shows it."""
    return lines.select(F.concat(F.lit(f"{label}> "), F.col(text)).alias("value"))
