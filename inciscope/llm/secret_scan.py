"""Incremental secret scanning over all versions of all files, using a ledger to avoid rescans.

Each text is a blob, content-addressed by its SHA-256. The ledger is a Parquet directory that
records which rule versions each blob was scanned with, and their findings. It stores only offsets,
never the secrets themselves. Every ledger row is self-contained, so an interrupted scan can be
recovered by rerunning it.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    flatten,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from inciscope.functions.expressions import named_struct
from inciscope.llm.corpus import text_or_empty
from inciscope.llm.spans import find_match_spans, replace_spans
from inciscope.operators.joins import lookup_join
from inciscope.sources import folders

LEDGER_DDL = (
    "blob_id binary, rule_versions array<bigint>, "
    "hits array<struct<rule_version: bigint, start: int, end: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that detects one kind of secret.

    A match is reported only if it also contains the ``confirm`` pattern; a rejected match still
    consumes its text. ``clue`` is a substring of every match, used as a prefilter so that most
    texts skip the regex.
    """

    kind: str
    pattern: str
    confirm: str = ""
    clue: str = ""

    @property
    def version(self) -> int:
        """A 64-bit fingerprint that changes whenever the rule does."""
        digest = hashlib.sha256(repr(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        confirm=r"""^[^:=]*[:=] *+["']?+.{6}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", clue="AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Adds the published formats of private keys and some widely used tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,32}-----",
        clue="-----BEGIN ",
    ),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", clue=".eyJ"
    ),
    SecretRule("url_login", r"(?<=://)[^\s:/@]{1,128}:[^\s/@]{3,128}(?=@)", clue="://"),
    SecretRule("github", r"\b(?:gh[pousr]|github_pat)_\w{36,}", clue="_"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", clue="xox"),
    SecretRule("google", r"\bAIza[\w-]{35}", clue="AIza"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}", clue="k_live_"),
)


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger and add a ``secrets`` column to every file version.

    ``file_versions`` must have a ``text`` column and the ``id_cols``, such as a path and a commit.
    ``secrets`` is an array of ``kind``, ``start`` and ``end`` structs (code points, end exclusive),
    sorted by start and then by rule order. Findings from inactive rule versions are ignored.

    Every input row is returned, including duplicates and rows with null IDs. A null text is treated
    as empty and has no secrets. Texts are scanned in full regardless of length.
    """
    spark = file_versions.sparkSession
    find_unscanned_blobs(
        file_versions, read_ledger(spark, ledger_path), rules, id_cols
    ).select(
        "blob_id", "rule_versions", concat(*map(_match_rule, rules)).alias("hits")
    ).write.parquet(
        ledger_path, mode="append"
    )

    findings = (
        read_ledger(spark, ledger_path)
        .filter(size("hits") > 0)
        .groupBy("blob_id")
        .agg(flatten(collect_set("hits")).alias("hits"))
        .select("blob_id", _ordered_hits(rules).alias("hits"))
        .select("blob_id", _format_findings(rules).alias("secrets"))
    )
    keyed_rows = file_versions.drop("secrets").select(
        struct("*").alias("row"), _blob_id()
    )
    return lookup_join(keyed_rows, findings, "blob_id", "left").select(
        "row.*", coalesce("secrets", array()).alias("secrets")
    )


def redact_secrets(scanned: DataFrame, placeholder: str = "<SECRET>") -> DataFrame:
    """Redact ``text`` in the output of `scan_secrets`; overlapping secrets share a placeholder."""
    redacted = replace_spans(col("text"), col("secrets"), lambda _: lit(placeholder))
    return scanned.withColumn("text", redacted).drop("secrets")


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger, creating its directory if it does not exist."""
    folders.make_folder(spark, ledger_path)
    return spark.read.schema(LEDGER_DDL).parquet(ledger_path)


def find_unscanned_blobs(
    file_versions: DataFrame,
    ledger: DataFrame,
    rules: Sequence[SecretRule],
    id_cols: Sequence[str],
) -> DataFrame:
    """Return ``blob_id``, ``text`` and the ``rule_versions`` missing from the ledger for each blob.

    Blobs are selected by hash alone. The text is then fetched from one file version per blob, which
    avoids the skew of sending every copy of a heavily duplicated blob to the same task.
    """
    blobs = file_versions.select(
        _blob_id(), xxhash64(*id_cols).alias("holder"), text_or_empty().alias("text")
    )
    active_versions = _versions(rules)
    blob_keys = blobs.select("blob_id", "holder")
    scanned_versions = flatten(collect_set("rule_versions"))
    unscanned = (
        blob_keys.unionByName(
            ledger.select("blob_id", "rule_versions"), allowMissingColumns=True
        )
        .groupBy("blob_id")
        .agg(
            F.min("holder").alias("holder"),
            array_except(active_versions, scanned_versions).alias("rule_versions"),
        )
        .filter(size("rule_versions") > 0)
    )
    return blobs.join(unscanned, ["holder", "blob_id"]).drop("holder")


def _blob_id() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("blob_id")


def _versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<bigint>")


def _match_rule(rule: SecretRule) -> Column:
    text = col("text")
    version = lit(rule.version).cast("bigint")
    spans = F.filter(
        find_match_spans(text, lit(rule.pattern)),
        lambda m: m["value"].rlike(rule.confirm),
    )
    hits = transform(
        spans,
        lambda m: named_struct(rule_version=version, start=m["start"], end=m["end"]),
    )
    needs_scan = array_contains("rule_versions", version) & text.contains(rule.clue)
    return when(needs_scan, hits).otherwise(array())


def _ordered_hits(rules: Sequence[SecretRule]) -> Column:
    """Return the active rules' hits with their 1-based rule index, sorted by start, then rule."""

    def add_rule_index(hit: Column) -> Column:
        rule_index = array_position(_versions(rules), hit["rule_version"]).cast("int")
        return named_struct(start=hit["start"], rule=rule_index, end=hit["end"])

    return sort_array(
        F.filter(transform("hits", add_rule_index), lambda hit: hit["rule"] > 0)
    )


def _format_findings(rules: Sequence[SecretRule]) -> Column:
    """Label the sorted hits with their kind, deduplicating those recorded by concurrent scans."""
    kinds = lit([rule.kind for rule in rules])
    distinct_hits = F.filter(
        "hits", lambda hit, index: ~hit.eqNullSafe(get("hits", index - 1))
    )
    return transform(
        distinct_hits,
        lambda hit: named_struct(
            kind=element_at(kinds, hit["rule"]), start=hit["start"], end=hit["end"]
        ),
    )
