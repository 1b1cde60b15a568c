"""Incremental maintenance of the nights table and its monthly summary, both partitioned by month."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from nightledger.functions.dates import month_start
from nightledger.functions.parsing import parse_date
from nightledger.model.calendar import (
    NIGHT_KEY,
    NIGHT_STATE,
    get_latest_changes,
    deduplicate_skewed_listings,
    deduplicate_nights,
)
from nightledger.model.measures import aggregate_nights, sum_columns
from nightledger.operators import sizing
from nightledger.operators.merge import filter_newer_changes, union_all
from nightledger.session import run_concurrently
from nightledger.sources.feeds import CHANGE_ORDER
from nightledger.sources.tables import declared_schema
from nightledger.storage.scratch import materialize, materialize_with_metrics
from nightledger.storage.tables import (
    Snapshot,
    TableStore,
    empty_dataframe,
    partition_name,
)

log = logging.getLogger(__name__)

NIGHTS = "nights"
QUARANTINE = "quarantined_updates"
SUMMARY = "monthly_summary"

# Month splits are hash-partitioned across tasks, so several per task are needed to balance the load.
_SPLITS_PER_TASK = 3


@dataclass(frozen=True)
class Merge:
    """The change set from merging a batch of updates into a nights table.

    ``changes`` holds the nights to upsert, each with its previous state, if any, in ``before``. ``months`` lists the
    month partitions that the batch covers.
    """

    changes: DataFrame
    months: list[str]

    @classmethod
    def of(cls, store: TableStore, table: str, batch: DataFrame) -> "Merge":
        month = partition_name(month_start("date"))
        latest, metrics = materialize_with_metrics(
            get_latest_changes(batch), months=collect_set(month)
        )
        stored = store.read_or_empty(
            table, metrics["months"], latest.select(*NIGHT_KEY), like=latest
        )
        changes = filter_newer_changes(stored, latest, NIGHT_KEY, CHANGE_ORDER)
        return cls(
            materialize(changes) if store.has(table) else changes,
            sorted(metrics["months"]),
        )

    def stage(self, store: TableStore, table: str) -> Snapshot:
        return store.stage_revision(
            table, self.changes.drop("before"), NIGHT_KEY, month_start("date")
        )

    def signed_states(self) -> DataFrame:
        """Return new states with ``sign`` 1 and replaced states with -1, for updating aggregates incrementally."""
        replaced = self.changes.filter(isnotnull("before")).select(
            "before.*", lit(-1).alias("sign")
        )
        return (
            self.changes.drop("before").withColumn("sign", lit(1)).unionByName(replaced)
        )


def store_nights(
    store: TableStore, calendar: DataFrame, updates: DataFrame | None = None
) -> int:
    """Write the nights table from the calendar and any initial updates, and return the row count."""
    if updates is None:
        updates = empty_dataframe(store.spark, declared_schema("calendar_updates"))
    staged = store.stage(
        NIGHTS,
        _current_nights_by_month(calendar, updates),
        month_start("date"),
        rebalance=False,
    )
    store.commit({NIGHTS: staged})
    return staged.rows_written


def merge_calendar_batch(store: TableStore, batch: DataFrame) -> list[str]:
    """Upsert calendar updates into the nights table, writing only changed rows, and return the batch's months.

    In the same commit, updates without a listing ID or a valid date are deduplicated and quarantined, and the summary,
    if it exists, is updated for those months.
    """
    with store.changing() as staged:
        merge = Merge.of(store, NIGHTS, batch)
        jobs = {
            NIGHTS: lambda: merge.stage(store, NIGHTS),
            QUARANTINE: lambda: stage_rejects(
                store, QUARANTINE, batch, night_reject_reason()
            ),
        }
        if store.has(SUMMARY):
            jobs[SUMMARY] = lambda: _stage_summary(store, merge)
        staged |= run_concurrently(jobs)
    log.info(
        "Changed %d nights and quarantined %d updates",
        *(staged[table].rows_written for table in (NIGHTS, QUARANTINE))
    )
    return merge.months


def store_summary(store: TableStore) -> int:
    """Write the summary of all nights by listing and month. ``merge_calendar_batch`` then keeps it up to date."""
    totals = aggregate_nights(store.read(NIGHTS), month_start("date").alias("month"))
    return store.replace(
        SUMMARY,
        totals.select("listing_id", "month", "nights", "occupied_nights"),
        col("month"),
    )


def night_reject_reason() -> Column:
    """Return the rejection reason for a calendar update with no listing ID or no valid date, otherwise null."""
    return when(isnull("listing_id"), "missing_listing").when(
        parse_date("date").isNull(), "unusable_date"
    )


def stage_rejects(
    store: TableStore, table: str, batch: DataFrame, reason: Column
) -> Snapshot:
    """Stage an append of the distinct updates with a non-null ``reason``, skipping those already quarantined."""
    rejected = (
        batch.withColumn("reason", reason).filter(col("reason").isNotNull()).distinct()
    )
    return store.stage_change(
        table,
        rejected.join(
            store.read_or_empty(table, like=rejected), "update_id", "left_anti"
        ),
    )


def _current_nights_by_month(calendar: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute ``current_nights`` in size-bounded month splits, so deduplication and the write share one shuffle."""
    date_counts = (
        calendar.select("date").union(updates.select("date")).groupBy("date").count()
    )
    month_counts = date_counts.groupBy(
        month_start(parse_date("date")).alias("month")
    ).agg(F.sum("count").alias("month_rows"))
    month_counts, metrics = materialize_with_metrics(
        month_counts, total=F.sum("month_rows")
    )
    split_id = pmod(
        xxhash64("listing_id"),
        ceil(col("month_rows") * _SPLITS_PER_TASK / sizing.ROWS_PER_TASK),
    )

    df = union_all(
        [deduplicate_skewed_listings(calendar), get_latest_changes(updates)]
    ).withColumn("month", month_start("date"))
    df = df.join(broadcast(month_counts), "month").withColumn(
        "piece", xxhash64("month", split_id)
    )
    df = sizing.repartition_for_row_count(
        df.select("row_no", *NIGHT_STATE, "piece"), metrics["total"] or 0, "piece"
    )
    return deduplicate_nights(df, "piece").select(*NIGHT_STATE)


def _stage_summary(store: TableStore, merge: Merge) -> Snapshot:
    sign = col("sign")
    deltas = merge.signed_states().select(
        "listing_id",
        month_start("date").alias("month"),
        sign.alias("nights"),
        (sign * col("occupied_flag")).alias("occupied_nights"),
    )
    grouped = union_all([store.read(SUMMARY, merge.months), deltas]).groupBy(
        "listing_id", "month"
    )
    return store.stage_change(
        SUMMARY,
        grouped.agg(*sum_columns("nights", "occupied_nights")),
        col("month"),
        merge.months,
    )
