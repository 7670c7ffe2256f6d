"""Secret scans that never scan the same text twice.

Texts are addressed by their content.  A ledger records, for every text once
seen, which rule versions have been run over it and what they found.  A scan
reads only the texts, and runs only the rules, that the ledger lacks; findings
are then joined back to every document and version that holds the text."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadpulse.session import new_checkpoint_path


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` counts if its group ``value`` (0: all of it) has
    ``least`` characters; shorter matches are passed over.  Texts without the
    literal ``needs`` are not searched."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    needs: str = ""

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(self).encode()).hexdigest()[:12]


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20, needs="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----", needs="PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", needs="eyJ"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", needs="gh"),
)
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,version:string>>"


def blob_of(text: Column) -> Column:
    """The address of a text's content; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """All spans of one rule in code points: the pieces between matches and
    the matches themselves, laid end to end, give each match's place."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value)) if rule.value else matches
    parts = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)).alias("gap"),
                         matches.alias("match"), values.alias("value"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                                end.alias("end"), F.lit(rule.version).alias("version"))).cast(SPANS)
        kept = F.when(F.length(part["value"]) >= rule.least, F.concat(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    found = text.rlike(rule.pattern)
    if rule.needs:
        found = text.contains(rule.needs) & found
    return F.when(found, F.aggregate(parts, none, add)["spans"]).otherwise(F.array().cast(SPANS))


def scan_unseen(texts: DataFrame, id_col: str, ledger: DataFrame | None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows ``blob, versions, spans`` for what the ledger lacks.

    ``texts`` has ``id_col`` and text, one row for each document or version.
    Each distinct text is scanned once: one row stands for all its copies, so
    the texts cross the network once, dealt out by their own ids."""
    addressed = texts.select(F.col(id_col).alias("_id"), blob_of(F.col("text")).alias("_blob"), F.coalesce(F.col("text"), F.lit("")).alias("_text"))
    blobs = addressed.groupBy(F.col("_blob").alias("blob")).agg(F.min("_id").alias("_first"))
    versions = F.array(*[F.lit(r.version) for r in rules])
    if ledger is None:
        blobs = blobs.withColumn("versions", versions)
    else:
        known = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("versions"))).alias("_known"))
        blobs = (blobs.join(known, "blob", "left")
                 .select("blob", "_first", F.array_except(versions, F.coalesce("_known", F.array().cast("array<string>"))).alias("versions"))
                 .where(F.size("versions") > 0))
    text, due = F.col("_text"), F.col("versions")
    spans = F.concat(*[F.when(F.array_contains(due, r.version), rule_spans(text, r, k)).otherwise(F.array().cast(SPANS)) for k, r in enumerate(rules)])
    one = (F.col("_blob") == F.col("blob")) & F.col("_id").eqNullSafe(F.col("_first"))
    # Repeated and null ids can hold the same text more than once.
    return addressed.join(blobs, one).select("blob", "versions", spans.alias("spans")).dropDuplicates(["blob"])


def _spans_by_blob(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blob, _spans`` of the texts in which the rules found something, in order of start, then of rule."""
    current = [r.version for r in rules]
    return (ledger.where(F.size("spans") > 0).groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("_all"))
            .select("blob", F.array_sort(F.filter("_all", lambda s: s["version"].isin(current))).alias("_spans")))


def findings(texts: DataFrame, id_col: str, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``id_col, spans`` for every row of ``texts``, from the ledger; spans are
    in order of start, then of rule.  Rows without a finding have an empty list."""
    rows = texts.select(id_col, blob_of(F.col("text")).alias("blob"))
    return rows.join(_spans_by_blob(ledger, rules), "blob", "left").select(id_col, F.coalesce("_spans", F.array().cast(SPANS)).alias("spans"))


def mask(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced; overlapping spans are one."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), new.alias("out"))

    return F.aggregate(spans, begin, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def new_ledger(spark: SparkSession, texts: DataFrame, id_col: str) -> DataFrame:
    """The ledger of all texts, written to the shared folder."""
    path = new_checkpoint_path(spark, "secret-ledger")
    scan_unseen(texts, id_col, None).write.parquet(path)
    return spark.read.parquet(path)


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's secrets: counts, a digest of the base rules' spans and
    all spans as ``kind:start:end`` (code points, end exclusive)."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    counts = [_count(F.col("spans"), r.kind) for r in BASE_RULES]
    return findings(docs, "doc_id", new_ledger(spark, docs, "doc_id")).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def mask_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with their secrets masked; ``n_chars`` follows the new text.

    Documents without a secret are returned as they are.  Findings are joined by
    the text's content, so ids may be null or repeated."""
    found = _spans_by_blob(new_ledger(spark, docs, "doc_id"), RULES).withColumnRenamed("blob", "_blob")
    masked = docs.withColumn("_blob", blob_of(F.col("text"))).join(found, "_blob", "left").withColumn(
        "_clean", F.when(F.col("_spans").isNotNull(), mask(F.col("text"), F.col("_spans"))).otherwise(F.col("text")))
    changed = F.when(F.col("_spans").isNotNull(), F.length("_clean").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    new = {"text": F.col("_clean").alias("text"), "n_chars": changed.alias("n_chars")}
    return masked.select(*[new.get(c, F.col(c)) for c in docs.columns])
