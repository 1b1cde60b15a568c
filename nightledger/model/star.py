"""The star schema: a fact table and three dimensions with consistent keys."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from nightledger.model.census import Census
from nightledger.model.dimensions import (
    COORDINATES,
    SURROGATE_KEY,
    build_date_dimension,
    assign_surrogate_keys,
    listing_dimension,
    build_location_dimension,
)
from nightledger.model.fact import (
    FACT_COLUMNS,
    build_daily_fact,
    build_facts_with_lineage,
    with_date_keys,
)
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.sizing import measure_for_broadcast, repartition_small_input
from nightledger.session import run_concurrently
from nightledger.sources.tables import Sources
from nightledger.storage.scratch import materialize

FACT = "fact_daily_revenue"
# Key columns per table, in load order. A dimension's key identifies a row; the fact's key identifies a night.
TABLE_KEYS = {
    "dim_listing": (SURROGATE_KEY,),
    "dim_location": COORDINATES,
    "dim_date": ("date_id",),
    FACT: ("listing_id", "date_id"),
}


@dataclass(frozen=True)
class StarSchema:
    dim_listing: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame
    fact_daily_revenue: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> "StarSchema":
        """Read each table by name using ``read_table``, such as a warehouse's ``table`` method."""
        return cls(*map(read_table, TABLE_KEYS))

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables by name: the dimensions, then the fact."""
        return {name: getattr(self, name) for name in TABLE_KEYS}

    def flat_view(self) -> DataFrame:
        """Return each fact row once, with its listing (excluding the description), location and date attributes.

        This scans the fact twice, so it is meant for stored tables; ``build_flat_view`` builds the same from sources.
        """
        fact = self.fact_daily_revenue
        keys = ["listing_id", *COORDINATES]
        listings, can_broadcast_listings = measure_for_broadcast(
            _select_listing_attributes(self.dim_listing)
        )
        locations, can_broadcast_locations = measure_for_broadcast(self.dim_location)
        if can_broadcast_listings and can_broadcast_locations:
            joined = fact.join(listings, "listing_id", "left").join(
                locations, list(COORDINATES), "left"
            )
        else:
            # Join both dimensions to the fact's distinct keys first, so that the fact is shuffled only once.
            key_counts = materialize(fact.groupBy(*keys).count())
            key_locations = salted_lookup_join(
                key_counts.drop("count"), locations, COORDINATES, ["listing_id"]
            )
            attributes = key_locations.join(listings, "listing_id", "left")
            # Fact rows may be exact duplicates, so salt by scan position, which is stable across task retries.
            numbered = fact.withColumn("place", monotonically_increasing_id())
            joined = salted_lookup_join(
                numbered,
                attributes,
                keys,
                ["place"],
                nulls_match=True,
                counts=key_counts,
            ).drop("place")
        return joined.join(broadcast(self.dim_date), "date_id", "left")


def assign_keys(
    calendar: DataFrame, listings: DataFrame, census: Census | None = None
) -> tuple[DataFrame, DataFrame, Census]:
    """Compute the keyed listings, the date dimension and the census once, so keys are consistent across tables."""

    def assign_date_keys() -> tuple[DataFrame, Census]:
        resolved_census = census or Census.of(calendar)
        return build_date_dimension(resolved_census.dates), resolved_census

    results = run_concurrently(
        {"listings": lambda: assign_surrogate_keys(listings), "dates": assign_date_keys}
    )
    return results["listings"], *results["dates"]


def build_star(sources: Sources, census: Census | None = None) -> StarSchema:
    """Build the star schema. Keys are assigned eagerly; the tables themselves stay lazy."""
    keyed, dim_date, census = assign_keys(sources.calendar, sources.listings, census)
    details = sources.listings_details
    tables = run_concurrently(
        {
            "dim_location": lambda: build_location_dimension(
                sources.listings, details, sources.neighbourhoods
            ),
            FACT: lambda: build_daily_fact(
                sources.calendar, sources.listings, keyed, dim_date, census
            ),
        }
    )
    return StarSchema(
        dim_listing=listing_dimension(keyed, details), dim_date=dim_date, **tables
    )


def build_flat_view(sources: Sources) -> DataFrame:
    """Build ``StarSchema.flat_view`` directly from sources, without storing the fact or shuffling it a second time.

    A fact row's coordinates are determined by its listing, so the fact's own join can add both dimensions.
    """
    details = sources.listings_details
    results = run_concurrently(
        {
            "keys": lambda: assign_keys(sources.calendar, sources.listings),
            "locations": lambda: materialize(
                build_location_dimension(
                    sources.listings, details, sources.neighbourhoods
                )
            ),
        }
    )
    keyed, dim_date, census = results["keys"]
    listing_attributes = materialize(
        _select_listing_attributes(listing_dimension(keyed, details, *COORDINATES))
    )
    attributes = salted_lookup_join(
        listing_attributes, results["locations"], COORDINATES, ["listing_id"]
    ).drop(*COORDINATES)
    facts = build_facts_with_lineage(
        repartition_small_input(sources.calendar, "row_no"),
        sources.listings,
        keyed,
        census,
        attributes,
    )
    columns = dict.fromkeys([*FACT_COLUMNS, *attributes.columns, *dim_date.columns])
    return with_date_keys(facts, dim_date).select(*columns)


def _select_listing_attributes(dim_listing: DataFrame) -> DataFrame:
    return dim_listing.drop("description").withColumnRenamed(
        SURROGATE_KEY, "listing_id"
    )
