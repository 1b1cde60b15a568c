"""Streaming jobs that maintain small aggregate tables: calendar feed health and occupancy by city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from nightledger.functions.dates import HOUR, seconds_interval
from nightledger.functions.numbers import total
from nightledger.incremental.nights import Merge
from nightledger.model.calendar import clean_calendar
from nightledger.model.listings import get_listing_cities, get_first_per_listing
from nightledger.model.measures import sum_columns
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.merge import union_all
from nightledger.session import run_concurrently
from nightledger.storage.scratch import materialize
from nightledger.storage.tables import Snapshot, TableStore
from nightledger.streaming.runner import (
    StreamOptions,
    UpdateDeduplicator,
    read_feed,
    start,
)

FEED_HEALTH = "feed_health"
LIVE_OCCUPANCY = "live_occupancy"
LIVE_NIGHTS = "live_nights"
LIVE_CITIES = "live_cities"


def watch_feed_health(
    store: TableStore,
    calendar_feed: str,
    listings: DataFrame,
    late_after: int = HOUR,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain data quality metrics for the calendar feed, grouped by change date.

    Counts all deliveries, the distinct updates, and those that are late or have an unknown listing or malformed value.
    """
    deduplicator = UpdateDeduplicator(store, f"{FEED_HEALTH}_seen")
    known_listings = materialize(
        get_first_per_listing(listings).withColumn("is_known", lit(True))
    )
    is_update = col("is_update")
    metric_conditions = {
        "deliveries": ~is_update,
        "updates": is_update,
        "late": col("received_at") > col("changed_at") + seconds_interval(late_after),
        "unknown_listing": is_update & isnull("is_known"),
        "bad_date": col("bad_date"),
        "bad_price": col("bad_price"),
    }

    def stage_totals(batch: DataFrame, updates: DataFrame) -> Snapshot:
        validated = clean_calendar(
            salted_lookup_join(updates, known_listings, ["listing_id"], ["update_id"])
        )
        combined = union_all(
            [validated.withColumn("is_update", lit(True)), batch.select("changed_at")]
        )
        by_day = combined.fillna({"is_update": False}).groupBy(
            to_date("changed_at").alias("day")
        )
        counts = by_day.agg(
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        return store.stage_revision(
            FEED_HEALTH,
            _add_deltas_to_totals(store, FEED_HEALTH, counts, ["day"]),
            ["day"],
        )

    def stage_batch(batch: DataFrame) -> dict[str, Snapshot]:
        new_updates = deduplicator.unseen(batch)
        return run_concurrently(
            {
                FEED_HEALTH: lambda: stage_totals(batch, new_updates),
                deduplicator.table: lambda: deduplicator.stage(new_updates),
            }
        )

    return start(
        FEED_HEALTH,
        read_feed(store.spark, "calendar_updates", calendar_feed, pace),
        store,
        stage_batch,
        pace,
    )


def watch_occupancy(
    store: TableStore,
    calendar_feed: str,
    details: DataFrame,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain the latest state of each night, and apply each change as a delta to its city's totals.

    ``booked_value`` is the sum of ``decimal_value``, which avoids rounding errors as values are added and retracted,
    and ``vast_value``, which holds the prices that overflow the decimal type. Listing cities are fixed at the first run.
    """
    if not store.has(LIVE_CITIES):
        store.replace(LIVE_CITIES, get_listing_cities(details))
    key_columns = ["city", "date"]
    sign = col("sign")
    occupied_flag = col("occupied_flag")
    value_delta = sign * occupied_flag * col("daily_price")
    decimal_delta = value_delta.try_cast("decimal(28, 12)")

    def stage_totals(merge: Merge) -> Snapshot:
        deltas = (
            merge.signed_states()
            .join(store.read(LIVE_CITIES), "listing_id", "left")
            .groupBy(*key_columns)
            .agg(
                F.sum(sign).alias("nights"),
                F.sum(sign * occupied_flag).alias("occupied_nights"),
                total(decimal_delta).alias("decimal_value"),
                total(when(decimal_delta.isNull(), value_delta)).alias("vast_value"),
            )
        )
        booked_value = col("decimal_value").cast("double") + col("vast_value")
        totals = _add_deltas_to_totals(
            store, LIVE_OCCUPANCY, deltas, key_columns
        ).withColumn("booked_value", booked_value)
        return store.stage_revision(LIVE_OCCUPANCY, totals, key_columns)

    def stage_batch(batch: DataFrame) -> dict[str, Snapshot]:
        merge = Merge.of(store, LIVE_NIGHTS, batch)
        return run_concurrently(
            {
                LIVE_NIGHTS: lambda: merge.stage(store, LIVE_NIGHTS),
                LIVE_OCCUPANCY: lambda: stage_totals(merge),
            }
        )

    return start(
        LIVE_OCCUPANCY,
        read_feed(store.spark, "calendar_updates", calendar_feed, pace),
        store,
        stage_batch,
        pace,
    )


def _add_deltas_to_totals(
    store: TableStore, table: str, deltas: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the stored totals plus ``deltas``, only for the keys present in ``deltas``."""
    stored_totals = store.read_or_empty(table, like=deltas).select(*deltas.columns)
    by_key = union_all(
        [stored_totals, deltas.withColumn("is_step", lit(True))]
    ).groupBy(*key_columns)
    totals = by_key.agg(
        *sum_columns(*deltas.drop(*key_columns).columns),
        bool_or("is_step").alias("is_touched"),
    )
    return totals.filter("is_touched").drop("is_touched")
