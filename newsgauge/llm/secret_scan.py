"""Incremental secret scanning over all versions of all files, using only Spark SQL functions.

Each version's content is a blob identified by its SHA-256. A ledger records which blobs were scanned
with which rule versions, along with the findings. A run scans only the missing (blob, rule version)
pairs, once each regardless of how many paths share the blob. The ledger stores digests and offsets,
never the secrets themselves.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from newsgauge.llm.bloom import apply_bloom_filter
from newsgauge.operators.reuse import materialise
from newsgauge.sources.storage import Journal


@dataclass(frozen=True)
class Rule:
    """A detection rule whose Java regex must not match the empty string. Leftmost, non-overlapping
    matches are findings, unless their capture ``group`` is shorter than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to common secret names, cloud access key ids, and long lower-case hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Private keys in PEM form (RFC 7468), JSON web tokens (RFC 7519) and passwords in URLs (RFC 3986).
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)
RULES = BASE_RULES + FORMAT_RULES

_TABLE_SCHEMAS = {
    "scanned": "blob binary, rule_versions array<string>",
    "findings": "blob binary, rule_version string, start bigint, end bigint",
}


class ScanLedger:
    """Scan history, stored as one segment folder per run. A segment is committed once the journal lists it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._journal = Journal(spark, f"{folder}/_journal")
        self._segments = (self._journal.latest() or {"segments": []})["segments"]

    def read(self, table: str) -> DataFrame:
        """Read all committed rows of the 'scanned' or 'findings' table."""
        paths = [f"{self._folder}/{segment}/{table}" for segment in self._segments]
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*paths)

    def record(self, scanned: DataFrame, findings: DataFrame) -> None:
        """Atomically append a run's rows to both tables."""
        segment = f"segment-{uuid.uuid4().hex}"
        findings.write.parquet(f"{self._folder}/{segment}/findings")
        scanned.write.parquet(f"{self._folder}/{segment}/scanned")
        self._journal.append({"segments": [*self._segments, segment]})
        self._segments.append(segment)


def _lengths(texts: Column) -> Column:
    return transform(texts, lambda text: length(text))


def scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the ``text`` of each ``blob`` with the rules in its ``rule_versions`` and return the findings.

    Spark returns regex matches without their offsets. A match's end offset is the cumulative length
    of all gaps and matches up to and including it, so a running sum recovers offsets in linear time.
    """

    def extract_matches(rule: Rule, group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    def apply_rule(rule: Rule) -> Column:
        lengths = arrays_zip(
            _lengths(split("text", rule.pattern)).alias("gap"),
            _lengths(extract_matches(rule, 0)).alias("matched"),
            _lengths(extract_matches(rule, rule.group)).alias("checked"),
        )
        should_extract = array_contains("rule_versions", rule.version) & col(
            "text"
        ).rlike(rule.pattern)
        return struct(
            lit(rule.version).alias("rule_version"),
            lit(rule.min_length).alias("min_length"),
            when(should_extract, lengths).alias("hits"),
        )

    hits_by_rule = blobs.select("blob", inline(array(*map(apply_rule, rules))))
    matches = hits_by_rule.select(
        "blob", "rule_version", "min_length", posexplode("hits").alias("number", "hit")
    )
    # Deduplicate so that repeated input rows are not double-counted in the running sum.
    matches = matches.filter(col("hit.matched").isNotNull()).distinct()
    running_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = matches.withColumn(
        "end", F.sum(col("hit.gap") + col("hit.matched")).over(running_window)
    )
    start = (col("end") - col("hit.matched")).alias("start")
    return with_end.filter("hit.checked >= min_length").select(
        "blob", "rule_version", start, "end"
    )


def _find_unscanned_blobs(
    blob_hashes: DataFrame, ledger: ScanLedger, rule_versions: Column
) -> DataFrame:
    """Return blobs with pending ``rule_versions``, each with the ``locator`` (key hash) of one file version."""
    blobs = blob_hashes.groupBy("blob").agg(F.min(xxhash64("key")).alias("locator"))
    scanned = (
        ledger.read("scanned")
        .groupBy("blob")
        .agg(flatten(collect_list("rule_versions")).alias("seen"))
    )
    pending_rules = array_except(rule_versions, coalesce("seen", array())).alias(
        "rule_versions"
    )
    return (
        blobs.join(scanned, "blob", "left")
        .select("blob", "locator", pending_rules)
        .filter(size("rule_versions") > 0)
    )


def scan_versions(
    versions: DataFrame,
    ledger_folder: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Update the ledger and return each row's ``keys``, ``blob`` and ``findings``.

    ``keys`` identify a version of a ``text``, such as a path and a revision. Findings have a ``kind``,
    a ``start`` and an exclusive ``end`` in code points, and are sorted by start, then by rule order.
    Each input row produces one output row, including duplicates and rows with null keys.
    Null text is treated as empty and has no findings, long texts are scanned in full, and other
    columns are ignored. Empty input returns no rows and leaves the ledger unchanged.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    ledger = ScanLedger(versions.sparkSession, ledger_folder)
    rule_versions = lit([rule.version for rule in rules])
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    texts = versions.select(struct(*keys).alias("key"), text)
    blob_hash = unhex(sha2("text", 256))
    blob_hashes = materialise(
        texts.select("key", blob_hash.alias("blob")), "blob-addresses"
    )

    unscanned = materialise(
        _find_unscanned_blobs(blob_hashes, ledger, rule_versions), "unseen-blobs"
    )
    if not unscanned.isEmpty():
        # Most texts in a long history are already scanned, so filter them out before the join can shuffle them.
        candidates = apply_bloom_filter(
            texts.withColumn("locator", xxhash64("key")), unscanned, "locator"
        )
        blobs = candidates.join(unscanned, "locator").filter(blob_hash == col("blob"))
        ledger.record(unscanned.drop("locator"), scan_blobs(blobs, rules))

    kinds = lit([rule.kind for rule in rules])
    rank = array_position(rule_versions, col("rule_version"))
    current_findings = (
        ledger.read("findings").withColumn("rank", rank.cast("int")).filter("rank > 0")
    )
    findings = transform(
        sort_array(collect_list(struct("start", "rank", "end"))),
        lambda span: struct(
            kinds[span.rank - 1].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    findings_by_blob = materialise(
        current_findings.groupBy("blob").agg(findings.alias("findings")),
        "blob-findings",
    )
    joined = blob_hashes.join(findings_by_blob, "blob", "left")
    return joined.select(
        "key.*", "blob", coalesce("findings", array()).alias("findings")
    )
