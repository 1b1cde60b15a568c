"""Listing history: SCD Type 2 versions, point-in-time prices and snapshot diffs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    expr,
    lit,
    struct,
    to_date,
    when,
)

from nightledger.functions.dates import HOUR, time_bucket
from nightledger.incremental.dimensions import latest_listing_updates
from nightledger.model.calendar import dated_rows
from nightledger.model.listings import SUMMARY_COLUMNS, get_first_per_listing
from nightledger.operators.dedup import last_per_key
from nightledger.operators.sequences import TwoLevelWindow, as_of_join
from nightledger.sources.feeds import CHANGE_ORDER
from nightledger.storage.scratch import materialize

COMPARED_COLUMNS = (
    "host_id",
    "host_name",
    "latitude",
    "longitude",
    "minimum_nights",
    "name",
    "price",
    "room_type",
)


def _filter_updates_with_id(updates: DataFrame) -> DataFrame:
    return updates.filter(col("id").isNotNull()).withColumnRenamed("id", "listing_id")


def listing_versions(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 listing versions, each valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    The initial version from ``listings`` has a null (unbounded) ``valid_from``. No-op updates create no new version.
    """
    state = struct(*SUMMARY_COLUMNS, "delisted").alias("state")
    initial_states = (
        get_first_per_listing(listings, *SUMMARY_COLUMNS)
        .withColumn("delisted", lit(False))
        .select("listing_id", state)
    )
    changes = (
        _filter_updates_with_id(updates)
        .fillna({"delisted": False})
        .withColumnRenamed("changed_at", "valid_from")
    )
    changes = changes.select("listing_id", "valid_from", "update_id", state)
    changes = last_per_key(changes, ["listing_id", "valid_from"], ["update_id"]).drop(
        "update_id"
    )

    window = TwoLevelWindow(
        ["listing_id"],
        ["valid_from"],
        coalesce(time_bucket("valid_from", HOUR), lit(-1)),
    )
    states = window.with_previous(
        changes.unionByName(initial_states, allowMissingColumns=True), "state", "before"
    )
    versions = materialize(
        states.filter(~col("state").eqNullSafe(col("before"))).drop("before")
    )
    versions = window.with_position(
        window.with_next(versions, "valid_from", "valid_to"), "version"
    )
    return versions.select(
        "listing_id",
        col("version").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def default_price_as_of(
    calendar: DataFrame, listings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Join each calendar row to the listing's default price as of midnight at the start of that date."""
    effective_date = date_add(
        to_date(col("changed_at") - expr("INTERVAL 1 MICROSECOND")), 1
    )
    changes = _filter_updates_with_id(updates).select(
        "listing_id", effective_date.alias("date"), "price", *CHANGE_ORDER
    )
    # Only a day's last change is in effect at midnight, so keep at most one version per listing per day.
    daily_changes = last_per_key(changes, ["listing_id", "date"], CHANGE_ORDER).drop(
        "changed_at"
    )
    versions = daily_changes.unionByName(
        get_first_per_listing(listings, "price"), allowMissingColumns=True
    )
    calendar_rows = dated_rows(calendar).select(
        "row_no", "listing_id", "date", "daily_price"
    )
    return as_of_join(
        calendar_rows,
        versions.withColumnRenamed("price", "default_price"),
        ["listing_id"],
        "date",
        "row_no",
    )


def snapshot_diff(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the listings that the updates would add, remove or change, with the names of the changed columns."""
    values = struct(*COMPARED_COLUMNS)
    before = get_first_per_listing(listings, *COMPARED_COLUMNS).select(
        "listing_id", values.alias("old")
    )
    after = latest_listing_updates(updates).select(
        col("id").alias("listing_id"), when(~col("delisted"), values).alias("new")
    )
    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",",
        *(when(~old[name].eqNullSafe(new[name]), name) for name in COMPARED_COLUMNS)
    )
    return (
        after.join(before, "listing_id", "left")
        .filter(~old.eqNullSafe(new))
        .select(
            "listing_id",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
        )
    )
