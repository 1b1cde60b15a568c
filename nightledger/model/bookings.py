"""Derive bookings and cancellations, which the calendar feed reports only as availability changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    isnull,
    to_date,
    when,
    zeroifnull,
)

from nightledger.functions.dates import HOUR, time_bucket
from nightledger.model.calendar import NIGHT_KEY, dated_rows
from nightledger.operators.sequences import TwoLevelWindow
from nightledger.sources.feeds import CHANGE_ORDER
from nightledger.storage.scratch import materialize


def availability_changes(updates: DataFrame) -> DataFrame:
    """Return the distinct updates with a valid night key, keeping only the key, change order and occupancy flag."""
    return (
        dated_rows(updates)
        .select(*NIGHT_KEY, *CHANGE_ORDER, "occupied_flag")
        .distinct()
    )


def booking_events(
    changes: DataFrame, initial_nights: DataFrame | None = None
) -> DataFrame:
    """Return the ``availability_changes`` that switch a night between available and occupied.

    A night's initial state comes from ``initial_nights`` and defaults to available.
    """
    night_window = TwoLevelWindow(
        NIGHT_KEY, CHANGE_ORDER, time_bucket("changed_at", HOUR)
    )
    lagged = night_window.with_previous(changes, "occupied_flag", "before")
    if initial_nights is not None:
        # Join only each night's first change, so a night with many changes does not skew the join.
        lagged = materialize(lagged)
        initial_states = initial_nights.withColumnRenamed("occupied_flag", "before")
        first_changes = lagged.filter(isnull("before")).drop("before")
        first_changes = first_changes.join(
            initial_states.filter(col("before") == 1).select(*NIGHT_KEY, "before"),
            list(NIGHT_KEY),
            "left",
        )
        lagged = lagged.filter(isnotnull("before")).unionByName(first_changes)
    return lagged.filter(col("occupied_flag") != zeroifnull("before")).select(
        "update_id",
        *NIGHT_KEY,
        "changed_at",
        when(col("occupied_flag") == 1, "booked").otherwise("cancelled").alias("event"),
        datediff("date", to_date("changed_at")).alias("lead_days"),
    )
