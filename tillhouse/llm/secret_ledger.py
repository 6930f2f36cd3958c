"""Incremental secret scanning across all file versions, without rescanning identical content.

Blobs are content-addressed by SHA-256. A ledger records which rule versions have been applied to each blob, along
with their findings. A new commit therefore scans only its new blobs, and editing a rule reruns only that rule. The
ledger stores offsets, never the secrets themselves. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tillhouse.llm.documents import text_or_empty, enrich_from_lookup
from tillhouse.operators.joins import MAX_BROADCAST_BYTES
from tillhouse.storage import Storage
from tillhouse.workspace import checkpointed, unique_name

# One row per blob and scan.
_ENTRY_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule:string,start:bigint,end:bigint>>"
_FINDINGS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"
_BYTES_PER_CONTENT_HASH = 64


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must never match the empty string.

    Leftmost non-overlapping matches are reported as findings unless capture `group` is shorter than `min_length`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier hashed from the rule's fields, so editing a rule needs no manual version bump."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with a documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class SecretLedger:
    """Stores scan results in a directory. Each scan appends one Parquet directory, visible only once complete."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("At least one rule is required")
        self._spark = spark
        self._storage = Storage(spark, folder)
        self._rules = list(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self._rules])

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and return each row of `file_versions` with the `blob_id` and `findings` of its `text`.

        Each row is one version of one path. Input columns pass through unless an output column has the same name. A
        finding has a `kind`, a `start` and an exclusive `end`, with offsets in code points. Findings are sorted by
        start, then by rule order. Null text is treated as empty and has no findings. Duplicate rows get identical
        findings, and empty input produces an empty result.
        """
        self.update(file_versions)
        return self._with_findings(file_versions)

    def update(self, file_versions: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return the number of pairs scanned."""
        blobs = file_versions.select(
            _content_hash().alias("blob"), text_or_empty().alias("text")
        )
        applied_rules = (
            self._entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        pending = checkpointed(
            blobs.select("blob")
            .distinct()
            .join(applied_rules, "blob", "left")
            .select(
                "blob",
                coalesce(array_except(self._versions, "seen"), self._versions).alias(
                    "rules"
                ),
            )
            .filter(size("rules") > 0)
        )
        num_blobs, num_pairs = pending.agg(count("*"), F.sum(size("rules"))).first()
        if not num_blobs:
            return 0
        if num_blobs * _BYTES_PER_CONTENT_HASH <= MAX_BROADCAST_BYTES:
            blobs = blobs.join(broadcast(pending.select("blob")), "blob", "left_semi")
        # Duplicates are dropped map-side before the shuffle, so a blob shared by many paths does not cause skew.
        entries = self._scanned(blobs.dropDuplicates(["blob"]).join(pending, "blob"))
        with self._storage.staging() as staging_dir:
            entries.write.parquet(self._storage.url(staging_dir))
            self._storage.publish(
                staging_dir,
                unique_name("scan"),
                {"blobs": num_blobs, "pairs": num_pairs},
            )
        return num_pairs

    def _entries(self) -> DataFrame:
        scan_paths = [
            self._storage.url(folder) for folder in self._storage.published("scan_*")
        ]
        if not scan_paths:
            return (
                self._spark.range(0)
                .select(inline(array().cast(f"array<struct<{_ENTRY_SCHEMA}>>")))
                .limit(0)
            )
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(*scan_paths)

    def _scanned(self, pending: DataFrame) -> DataFrame:
        """Apply each blob's pending rules and return the new ledger entries.

        Spark does not report match offsets, so they are computed as a running sum of match and gap lengths.
        """
        rule_matches = [
            when(array_contains("rules", rule.version), _matches(rule))
            for rule in self._rules
        ]
        end_offset = F.sum(col("gap") + col("length")).over(
            Window.partitionBy("blob", "rule").orderBy("number")
        )
        finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
        return (
            pending.select(
                "blob",
                "rules",
                inline_outer(flatten(array_compact(array(*rule_matches)))),
            )
            .withColumn("end", end_offset)
            .groupBy("blob", "rules")
            .agg(collect_list(when(col("long_enough"), finding)).alias("findings"))
        )

    def _with_findings(self, file_versions: DataFrame) -> DataFrame:
        kind = element_at(lit([rule.kind for rule in self._rules]), col("rule_no"))
        finding = struct(kind.alias("kind"), "start", "end").alias("finding")
        findings_by_blob = (
            self._entries()
            .select("blob", inline("findings"))
            .withColumn(
                "rule_no", array_position(self._versions, col("rule")).cast("int")
            )
            .filter(col("rule_no") > 0)
            .groupBy(col("blob").alias("key"))
            .agg(
                sort_array(collect_set(struct("start", "rule_no", finding)))[
                    "finding"
                ].alias("findings")
            )
        )
        no_findings = array().cast(_FINDINGS_TYPE)
        with_blob_id = file_versions.withColumn("blob_id", sha2(text_or_empty(), 256))
        return enrich_from_lookup(
            with_blob_id,
            unhex("blob_id"),
            findings_by_blob,
            lambda match: {"findings": coalesce(match["findings"], no_findings)},
        )


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _matches(rule: SecretRule) -> Column:
    """Return the length of each match and of the gap before it, or null if there are no matches."""

    def describe_match(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["value"]) >= rule.min_length).alias("long_enough"),
        )

    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", lit(rule.pattern), 0).alias("match"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("value"),
    )
    matches = F.filter(parts, lambda part: part["match"].isNotNull())
    return when(col("text").rlike(rule.pattern), transform(matches, describe_match))
