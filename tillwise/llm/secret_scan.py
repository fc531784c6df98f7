"""Incremental secret scanning over every version of every file, deduplicated by content hash.

Each text is identified by its SHA-256 hash (``blob``) and each rule by a hash of its definition. The ``secret_ledger``
table records the rule versions each blob has been scanned with and their findings. A run scans only the (blob, rule
version) pairs missing from the ledger, appends the results, and joins the findings back to every row with that blob.
Duplicates, renamed files and reverted edits are therefore hashed but not rescanned with unchanged rules. On incremental
runs, Bloom filters prune most unrelated ledger rows and already scanned texts before the shuffles.

The ledger stores only offsets, never the secrets themselves. The scan uses only built-in DataFrame functions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillwise.errors import SettingsError
from tillwise.functions.columns import evaluate_once, lookup, zero_if_null, named_struct
from tillwise.llm.documents import look_up, row_no, text
from tillwise.operators.bloom import bloom_might_contain
from tillwise.operators.bounded import (
    is_small,
    hint_sort_merge_join,
    create_small_dataframe,
)
from tillwise.sources.storage import Location, exists, write_report
from tillwise.sources.tables import staged, get_table_path

LEDGER_TABLE = "secret_ledger"
_FINDINGS_TYPE = "array<struct<rule_version: bigint, start: bigint, end: bigint>>"
_LEDGER_SCHEMA = f"blob binary, rule_versions array<bigint>, found {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match is skipped if its capture group ``secret_group`` is shorter
    than ``min_length`` characters, and no other match can start inside it. A finding spans the full match.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the fields that affect matching. Changing ``kind`` does not change the version."""
        definition = f"{self.secret_group} {self.min_length} {self.pattern}"
        return int.from_bytes(
            hashlib.sha256(definition.encode()).digest()[:8], signed=True
        )


# Assignments to credential-like names, access key IDs and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus private key headers, JSON Web Tokens, passwords in URLs and bearer tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY[A-Z ]{0,8}-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s/@]++)@", secret_group=1, min_length=4
    ),
    SecretRule("bearer", r"Bearer [A-Za-z0-9+/_.~-]{20,}+=*+"),
)


def scan_history(
    history: DataFrame,
    folder: Location,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan ``history`` for secrets and return each row's ``keys`` (e.g. path and revision), ``blob`` and ``findings``.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in zero-based code points. Findings
    are sorted by start, then by the order of ``rules``. The ledger is stored in ``folder`` alongside ``scan_report``,
    which records how many blobs and (blob, rule version) pairs this run scanned.

    Null and empty texts have no findings, and long texts are never truncated. Rows with null or duplicate keys are
    preserved, other columns are ignored, and empty input produces an empty result.
    """
    if not rules or len({rule.version for rule in rules}) < len(rules):
        raise SettingsError(
            "a scan needs at least one rule, and no two rules may have the same definition"
        )
    spark = history.sparkSession
    ledger_path = get_table_path(folder, LEDGER_TABLE)
    hashed_docs = history.select(
        F.struct(*keys).alias("key"), F.make_valid_utf8(text()).alias("text")
    )
    hashed_docs = hashed_docs.withColumn("blob", F.unhex(F.sha2("text", 256)))
    blob_refs = staged(hashed_docs.select("key", "blob", row_no()), "blob-holders")
    is_incremental = exists(spark, ledger_path)
    blob_filter = (
        bloom_might_contain(blob_refs, "blob") if is_incremental else F.lit(True)
    )

    def read_ledger() -> DataFrame:
        if not exists(spark, ledger_path):
            return create_small_dataframe(spark, [], _LEDGER_SCHEMA)
        return (
            spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path).filter(blob_filter)
        )

    scan_metrics = Observation()
    n_pairs = zero_if_null(F.sum(F.size("rule_versions"))).alias("n_pairs_scanned")
    unscanned = _find_unscanned_blobs(blob_refs, read_ledger(), rules).observe(
        scan_metrics, F.count("*").alias("n_blobs_scanned"), n_pairs
    )
    unscanned = staged(unscanned, "unseen-blobs")
    if scan_metrics.get["n_blobs_scanned"]:
        _scan_texts(
            _join_blob_texts(unscanned, hashed_docs, is_incremental), rules
        ).write.mode("append").parquet(ledger_path)
    write_report(spark, folder, "scan_report", scan_metrics.get)

    joined = look_up(
        blob_refs, _get_findings(read_ledger(), rules), "blob", spread_by="row_no"
    )
    findings = F.coalesce("findings", F.array()).alias("findings")
    return joined.select("key.*", F.lower(F.hex("blob")).alias("blob"), findings)


def _find_unscanned_blobs(
    blob_refs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob that needs scanning, with the ``rule_versions`` it has not been scanned with yet."""
    scanned = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    required_versions = F.lit([rule.version for rule in rules]).cast("array<bigint>")
    return (
        blob_refs.select("blob")
        .distinct()
        .join(hint_sort_merge_join(scanned), "blob", "left")
        .select(
            "blob",
            F.array_except(required_versions, F.coalesce("seen", F.array())).alias(
                "rule_versions"
            ),
        )
        .filter(F.size("rule_versions") > 0)
    )


def _join_blob_texts(
    blobs: DataFrame, hashed_docs: DataFrame, is_incremental: bool
) -> DataFrame:
    """Join each blob to one copy of its text. Texts are filtered and deduplicated map-side before the shuffle."""
    texts = hashed_docs.select("blob", "text")
    if is_small(blobs):
        texts = texts.join(F.broadcast(blobs.select("blob")), "blob", "left_semi")
    elif is_incremental:
        texts = texts.select(evaluate_once("blob").alias("blob"), "text").filter(
            bloom_might_contain(blobs, "blob")
        )
    return texts.dropDuplicates(["blob"]).join(hint_sort_merge_join(blobs), "blob")


def _scan_texts(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each text into one ledger row, so rule versions and their findings are always written together.

    A match's end offset is the running total of match and gap lengths. The input is already partitioned by blob, so
    the window needs no shuffle.
    """
    matches = F.concat(*map(_match_rule, rules))
    end_offset = F.sum("match.advance").over(
        Window.partitionBy("blob", "match.rule_version").orderBy("match_no")
    )
    span = F.expr("struct(match.rule_version, end - match.length AS start, end)")
    return (
        texts.select(
            "blob",
            "rule_versions",
            F.posexplode_outer(matches).alias("match_no", "match"),
        )
        .withColumn("end", end_offset)
        .groupBy("blob", "rule_versions")
        .agg(F.collect_list(F.when(F.col("match.counts"), span)).alias("found"))
    )


def _match_rule(rule: SecretRule) -> Column:
    """Return the rule's matches in order, or an empty array if the blob was already scanned with it.

    Each match's ``advance`` is the distance from the end of the previous match to its own end.
    """
    pattern = F.lit(rule.pattern)
    version = F.lit(rule.version).cast("bigint")
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.secret_group).alias("secret"),
    )

    def to_match_struct(segment: Column) -> Column:
        length = F.length(segment["whole"])
        meets_min_length = F.length(segment["secret"]) >= rule.min_length
        return named_struct(
            rule_version=version,
            advance=F.length(segment["gap"]) + length,
            length=length,
            counts=meets_min_length,
        )

    matches = F.transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        to_match_struct,
    )
    return F.when(
        F.array_contains("rule_versions", version) & F.rlike("text", pattern), matches
    ).otherwise(F.array())


def _get_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the findings of ``rules`` for each blob that has any, deduplicated across runs."""
    rule_index = lookup(
        {rule.version: index for index, rule in enumerate(rules)}, "rule_version"
    )
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.sort_array(F.collect_set(F.struct("start", "turn", "end")))
    findings = F.transform(
        spans,
        lambda span: named_struct(
            kind=kinds[span["turn"]], start=span["start"], end=span["end"]
        ),
    )
    matches = (
        ledger.select("blob", F.inline("found"))
        .withColumn("turn", rule_index)
        .filter(F.col("turn").isNotNull())
    )
    return matches.groupBy("blob").agg(findings.alias("findings"))
