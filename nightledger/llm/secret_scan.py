"""Incremental secret scanning over every version of every file, using only built-in DataFrame functions.

Each version is identified by the SHA-256 of its content (its blob). The ledger records which rule versions each blob
has been scanned with, along with their matches. A scan therefore evaluates only new (blob, rule version) pairs, once
each, regardless of how many paths and revisions share that content.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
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
    when,
    xxhash64,
)

from nightledger.llm.secret_rules import DEFAULT_RULES, SecretRule
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.selection import Selection
from nightledger.storage.scratch import materialize
from nightledger.storage.tables import TableStore

SCAN_LEDGER_TABLE = "secret_scans"
_FINDINGS_SCHEMA = "array<struct<start: bigint, rank: int, kind: string, end: bigint>>"


def scan_secrets(
    versions: DataFrame,
    ledger: TableStore,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally scan the ``text`` of all versions, update the ledger, and return each version's findings.

    ``keys`` names the columns that identify a text's source, such as a path and a revision. Each output row has those
    columns, its ``blob`` and its ``findings``: ``kind``, ``start`` and exclusive ``end`` in code points, ordered by
    start and then by the rule's ``rank`` in ``rules``. Neither the result nor the ledger contains secret values.

    Null text is treated as the empty blob and has no findings. Texts are never truncated. Duplicate rows and rows with
    null keys are processed normally, and empty input produces empty output.
    """
    text = coalesce("text", lit(""))
    contents = versions.select(
        struct(*keys).alias("origin"), sha2(text, 256).alias("blob"), text.alias("text")
    )
    contents = contents.withColumn("holder", xxhash64("origin"))
    blob_refs = materialize(contents.drop("text"))
    with ledger.changing() as staged:
        staged[SCAN_LEDGER_TABLE] = ledger.stage_change(
            SCAN_LEDGER_TABLE, _scan_pending_blobs(contents, blob_refs, ledger, rules)
        )
    joined = salted_lookup_join(
        blob_refs,
        _extract_findings(ledger.read(SCAN_LEDGER_TABLE), rules),
        ["blob"],
        spread_by=["holder"],
    )
    return joined.select(
        "origin.*",
        "blob",
        coalesce("findings", array().cast(_FINDINGS_SCHEMA)).alias("findings"),
    )


def _scan_pending_blobs(
    texts: DataFrame,
    blob_refs: DataFrame,
    ledger: TableStore,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Scan one copy of each blob that has pending rule versions, and return a ledger row per blob."""
    pending = blob_refs.groupBy("blob").agg(F.min("holder").alias("holder"))
    pending = pending.withColumn("rules", lit([rule.version for rule in rules]))
    if ledger.has(SCAN_LEDGER_TABLE):
        scanned = (
            ledger.read(SCAN_LEDGER_TABLE)
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        new_rules = coalesce(array_except("rules", "seen"), "rules")
        pending = (
            pending.join(scanned, "blob", "left")
            .select("blob", "holder", new_rules.alias("rules"))
            .filter(size("rules") > 0)
        )
    selection = Selection.of(pending, "holder")
    candidates = selection.sieve(texts) if selection.count else texts.limit(0)
    blobs = candidates.join(selection.rows.hint("shuffle_hash"), ["holder", "blob"])
    return blobs.select(
        "blob",
        "rules",
        array_compact(array(*map(_match_and_gap_lengths, rules))).alias("matches"),
    ).distinct()


def _match_and_gap_lengths(rule: SecretRule) -> Column:
    """Return the lengths of a rule's matches and of the gaps before them, which are enough to derive their offsets.

    The result is null if the rule is not pending or does not match.
    """
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        transform(split(text, rule.pattern), lambda gap: length(gap)).alias("gap"),
        transform(
            regexp_extract_all(text, pattern, 0), lambda match: length(match)
        ).alias("length"),
        transform(
            regexp_extract_all(text, pattern, rule.group),
            lambda value: length(value) >= rule.shortest,
        ).alias("counts"),
    )
    has_match = (
        array_contains("rules", rule.version)
        & text.contains(rule.keyword)
        & text.rlike(rule.pattern)
    )
    return when(
        has_match, struct(lit(rule.version).alias("rule"), segments.alias("pieces"))
    )


def _extract_findings(scans: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the findings of the given rule versions for each blob that has any."""
    rank = (
        array_position(lit([rule.version for rule in rules]), col("rule")).cast("int")
        - 1
    )
    matches = (
        scans.select("blob", inline("matches"))
        .withColumn("rank", rank)
        .filter(col("rank") >= 0)
    )
    segments = matches.select(
        "blob", "rank", posexplode("pieces").alias("number", "piece")
    )
    cumulative_window = Window.partitionBy("blob", "rank").orderBy("number")
    end = F.sum(col("piece.gap") + col("piece.length")).over(cumulative_window)
    with_offsets = segments.repartition("blob").withColumn("end", end)
    kind = get(lit([rule.kind for rule in rules]), "rank")
    finding = struct(
        (col("end") - col("piece.length")).alias("start"),
        "rank",
        kind.alias("kind"),
        "end",
    )
    return (
        with_offsets.filter("piece.counts")
        .groupBy("blob")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
