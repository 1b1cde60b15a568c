"""Streaming job that joins listing edits to the calendar changes that follow them.

Spark's stream-stream outer join requires a watermark and would drop late rows. Instead, both feeds are logged to a
table partitioned by month, new matches are appended, and an unmatched edit's row is deleted once a match arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from nightledger.functions.dates import DAY, month_start, seconds_interval, time_bucket
from nightledger.functions.parsing import parse_price
from nightledger.operators.joins import salted_many_to_many_join
from nightledger.operators.merge import union_all
from nightledger.session import run_concurrently
from nightledger.storage.scratch import materialize
from nightledger.storage.tables import Snapshot, TableStore, collect_partition_names
from nightledger.streaming.runner import (
    StreamOptions,
    UpdateDeduplicator,
    read_feed,
    start,
)

UPDATES = "logged_updates"
FOLLOWUPS = "edit_followups"


def track_followups(
    store: TableStore,
    listing_feed: str,
    calendar_feed: str,
    within: int = DAY,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``FOLLOWUPS`` as a left join of listing edits to calendar changes in the next ``within`` seconds."""
    edits = read_feed(
        store.spark, "listing_updates", listing_feed, pace
    ).withColumnRenamed("id", "listing_id")
    changes = read_feed(
        store.spark, "calendar_updates", calendar_feed, pace
    ).withColumn("price", parse_price("price"))
    updates = (
        union_all(
            [
                edits.withColumn("is_edit", lit(True)),
                changes.withColumn("is_edit", lit(False)),
            ]
        )
        .filter(col("listing_id").isNotNull())
        .select("is_edit", "update_id", "listing_id", "changed_at", "price")
    )
    deduplicator = UpdateDeduplicator(store, UPDATES, identity=["is_edit", "update_id"])

    def stage_followups(new_updates: DataFrame) -> Snapshot:
        candidates = new_updates.withColumn("is_new", lit(True))
        months = []
        if store.has(UPDATES):
            months = _get_months_in_range(new_updates, within)
            history = store.read(
                UPDATES, months, new_updates.select("listing_id").distinct()
            ).drop("day")
            candidates = materialize(
                candidates.unionByName(history.withColumn("is_new", lit(False)))
            )
        matches = materialize(_find_new_matches(candidates, within))
        matched_ids = matches.select("listing_update_id").distinct()
        unmatched_edits = _select_edits(new_updates).join(
            matched_ids, "listing_update_id", "left_anti"
        )
        deletes = store.read_or_empty(
            FOLLOWUPS, months, matched_ids, like=matches
        ).filter(isnull("calendar_update_id"))
        key_columns = ["listing_update_id", "calendar_update_id"]
        month = month_start("edited_at")
        return store.stage_revision(
            FOLLOWUPS,
            union_all([matches, unmatched_edits]),
            key_columns,
            month,
            deletes,
        )

    def stage_batch(batch: DataFrame) -> dict[str, Snapshot]:
        new_updates = deduplicator.unseen(batch)
        extra_columns = ("listing_id", "changed_at", "price")
        return run_concurrently(
            {
                UPDATES: lambda: deduplicator.stage(new_updates, *extra_columns),
                FOLLOWUPS: lambda: stage_followups(new_updates),
            }
        )

    return start(FOLLOWUPS, updates, store, stage_batch, pace)


def _get_months_in_range(batch: DataFrame, within: int) -> list[str]:
    first_month, last_month = (
        month_start(col("changed_at") + sign * seconds_interval(within))
        for sign in (-1, 1)
    )
    months = batch.select(
        explode(sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))).alias(
            "month"
        )
    )
    return collect_partition_names(months, col("month"))


def _select_edits(updates: DataFrame) -> DataFrame:
    column_mapping = {
        "update_id": "listing_update_id",
        "price": "default_price",
        "changed_at": "edited_at",
    }
    return updates.filter("is_edit").drop("is_edit").withColumnsRenamed(column_mapping)


def _find_new_matches(updates: DataFrame, within: int) -> DataFrame:
    """Range join edits to calendar changes, keeping the pairs in which at least one side ``is_new``.

    Each edit is joined only to the changes in its own time bucket and the next.
    """
    edit_bucket = time_bucket("edited_at", within)
    edits = _select_edits(updates).withColumnRenamed("is_new", "edit_is_new")
    changes = updates.filter(~col("is_edit")).withColumnRenamed(
        "update_id", "calendar_update_id"
    )
    pairs = salted_many_to_many_join(
        changes.withColumn("slot", time_bucket("changed_at", within)),
        edits.withColumn("slot", explode(array(edit_bucket, edit_bucket + 1))),
        on=["listing_id", "slot"],
        left_id="calendar_update_id",
        right_id="listing_update_id",
        how="inner",
    )
    changed_at = col("changed_at")
    edited_at = col("edited_at")
    return (
        pairs.filter(
            (changed_at >= edited_at)
            & (changed_at < edited_at + seconds_interval(within))
        )
        .filter(col("is_new") | col("edit_is_new"))
        .withColumnRenamed("price", "daily_price")
        .select(
            "listing_update_id",
            "calendar_update_id",
            "listing_id",
            "default_price",
            "daily_price",
            "edited_at",
        )
    )
