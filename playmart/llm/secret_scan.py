"""Incremental secret scanning across all file versions, scanning each distinct text only once.

Texts are content-addressed by their SHA-256, stored as ``blob``. The ledger is a Parquet directory
with one row of results for each blob and rule version scanned. It stores offsets only, never the
secrets. Rows are independent, so a scan that fails partway leaves a valid ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.corpus import text_or_empty
from playmart.operators.joins import fits_broadcast, skew_aware_join
from playmart.sources.files import SharedPath
from playmart.sources.scratch import materialized

_LEDGER_SCHEMA = (
    "blob string, rule_version string, spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost, non-overlapping Java regex matches.

    A match whose ``group`` is shorter than ``min_length`` is dropped, but still consumes its text.
    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's fingerprint. Changing the rule causes all blobs to be rescanned with it."""
        return f"{self.kind}@{sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]...)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)


def scan_secrets(
    file_versions: DataFrame,
    ledger_dir: str,
    location_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Append results for unscanned blobs to the ledger and return the findings for each input row.

    ``file_versions`` has ``text`` and the ``location_cols``, such as path and commit. Every row,
    including duplicates and rows with null locations, is returned with its location columns and
    ``findings``: an array of ``kind``, ``start`` and ``end``, sorted by start and then rule order.
    Offsets are zero-based code points, end exclusive. A null or empty text has no findings. Ledger
    entries for other rule versions are ignored.
    """
    spark = file_versions.sparkSession
    hashed_texts = file_versions.select(
        F.struct(*location_cols).alias("place"),
        F.sha2(text_or_empty(), 256).alias("blob"),
        text_or_empty(),
    )
    with materialized(
        _find_unscanned_blobs(hashed_texts, read_ledger(spark, ledger_dir), rules)
    ) as unscanned:
        if not unscanned.isEmpty():
            _scan(_join_blob_texts(unscanned, hashed_texts), rules).write.mode(
                "append"
            ).parquet(ledger_dir)
    findings = _collect_findings(read_ledger(spark, ledger_dir), rules)
    joined = skew_aware_join(hashed_texts.drop("text"), findings, "blob", "left")
    return joined.select("place.*", F.coalesce("findings", F.array()).alias("findings"))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read all ``blob``, ``rule_version`` and ``spans`` entries, creating the ledger if missing."""
    SharedPath(spark, ledger_dir).mkdir()
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_dir)


def _find_unscanned_blobs(
    hashed_texts: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs that need scanning, with their pending rule versions in ``due``."""
    rule_versions = [rule.version for rule in rules]
    entries = ledger.filter(F.col("rule_version").isin(rule_versions))
    scanned = entries.groupBy("blob").agg(F.collect_set("rule_version").alias("seen"))
    pending_versions = F.array_except(
        F.lit(rule_versions), F.coalesce("seen", F.array())
    )
    blobs = hashed_texts.select("blob").distinct().join(scanned, "blob", "left")
    return blobs.select("blob", pending_versions.alias("due")).filter(F.size("due") > 0)


def _join_blob_texts(unscanned: DataFrame, hashed_texts: DataFrame) -> DataFrame:
    """Return one row per unscanned blob, with its text.

    If ``unscanned`` is small enough to broadcast, already scanned texts are not shuffled.
    """
    texts = hashed_texts.select("blob", "text")
    if fits_broadcast(unscanned):
        return texts.join(F.broadcast(unscanned), "blob").dropDuplicates(["blob"])
    return texts.dropDuplicates(["blob"]).join(unscanned, "blob")


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's pending rules and return the new ledger rows.

    A match's end offset is the cumulative sum of the gap and match lengths up to and including it.
    """
    rule_results = F.array(
        *(
            F.when(F.array_contains("due", rule.version), _extract_match_segments(rule))
            for rule in rules
        )
    )
    segments = blobs.select("blob", F.inline(F.array_compact(rule_results))).select(
        "blob", "rule_version", F.posexplode_outer("pieces").alias("number", "piece")
    )
    cumulative_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    with_offsets = segments.withColumn(
        "end", F.expr("sum(piece.gap + piece.length)").over(cumulative_window)
    )
    span = F.struct((F.col("end") - F.col("piece.length")).alias("start"), "end")
    spans = F.sort_array(F.collect_list(F.when(F.col("piece.passes"), span)))
    return with_offsets.groupBy("blob", "rule_version").agg(spans.alias("spans"))


def _extract_match_segments(rule: SecretRule) -> Column:
    """Return each match's preceding gap, its length, and whether its group meets ``min_length``."""

    def group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(rule.pattern), group), F.length
        )

    segments = F.arrays_zip(
        F.transform(F.split("text", rule.pattern), F.length).alias("gap"),
        group_lengths(0).alias("length"),
        F.transform(
            group_lengths(rule.group), lambda length: length >= rule.min_length
        ).alias("passes"),
    )
    return F.struct(
        F.lit(rule.version).alias("rule_version"),
        F.when(F.col("text").rlike(rule.pattern), segments).alias("pieces"),
    )


def _collect_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Aggregate ``findings`` for each blob that has any, deduplicating concurrent scans' rows."""
    rule_versions = [rule.version for rule in rules]
    kinds = F.lit([rule.kind for rule in rules])
    rule_index = (
        F.array_position(F.lit(rule_versions), F.col("rule_version"))
        .cast("int")
        .alias("rule")
    )
    entries = ledger.filter(F.col("rule_version").isin(rule_versions))
    spans = entries.select("blob", rule_index, F.inline("spans"))
    findings = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
        lambda span: F.struct(
            F.element_at(kinds, span.rule).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return spans.groupBy("blob").agg(findings.alias("findings"))
