"""Telling nights that a host blocked from nights that guests booked.

The calendar does not say which is which, so the evidence is how nights are closed. A *spell* is a stretch of occupied
nights that one edit closed, or that the calendar delivered as occupied. Booked spells end at the rate at which stays
end, slowed down in a busy listing by stays that follow each other without a gap. Blocked spells end at a much slower
rate of their own. That rate, and the share of blocked spells, are fitted to all spells by expectation maximization.

Where some hosts report what became of their nights, each kind of spell gets the share of blocked nights that they
report for it, and the model's own figure only stands in where reports are few.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    log2,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from nightledger.functions.dates import MINUTE, seconds_interval
from nightledger.functions.numbers import clip
from nightledger.model.calendar import (
    NIGHT_KEY,
    current_nights,
    with_real_date,
    deduplicate_skewed_listings,
)
from nightledger.model.listings import get_first_per_listing
from nightledger.operators.dedup import first_per_key
from nightledger.operators.sizing import repartition_for_row_count
from nightledger.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Spells closed by one edit and no longer than this show how long a stay is. Without any, the typical stay is assumed.
MAX_STAY_NIGHTS = 28
TYPICAL_STAY_NIGHTS = 4.0
# Blocks last at least this long on average; without a floor the fit could explain ordinary stays as blocks.
MIN_MEAN_BLOCK_NIGHTS = 30.0
# Without reports: the chance that a whole run of fewer nights than the listing's minimum stay is blocked.
BELOW_MIN_STAY_BLOCK_PROBABILITY = 0.8
# The model's own figure for a kind of spell counts as this many reported nights.
MODEL_WEIGHT = 50
# Neighbouring nights that changed within this many seconds were closed by the same edit.
EDIT_WINDOW_SECONDS = 30 * MINUTE

_EM_ITERATIONS = 200


@dataclass(frozen=True)
class BlockParams:
    """The share of occupied spells that are blocks, and the chance that a block ends after any one night."""

    share: float = 0.05
    ending: float = 1 / 60

    def log_odds(self, length, ended, booked_ending, ln):
        """That a spell of ``length`` nights is a block. It has ``ended`` (1), or run out of the calendar (0).

        The arguments are all columns or all arrays, and ``ln`` is the logarithm for them.
        """
        as_block = (
            math.log(self.share)
            + (length - 1) * math.log(1 - self.ending)
            + ended * math.log(self.ending)
        )
        as_stays = (
            math.log(1 - self.share)
            + (length - 1) * ln(1 - booked_ending)
            + ended * ln(booked_ending)
        )
        return as_block - as_stays


def blocked_nights(
    calendar: DataFrame,
    updates: DataFrame,
    listings: DataFrame,
    reports: DataFrame | None = None,
    below_minimum_blocked: float = BELOW_MIN_STAY_BLOCK_PROBABILITY,
) -> DataFrame:
    """Every occupied night with its ``blocked_probability``, a ``verdict`` and the revenue to expect from it."""
    states = current_nights(calendar, updates).join(
        get_first_per_listing(listings, "price", "minimum_nights"), "listing_id"
    )
    spells = _build_occupied_spells(states)
    blocks = _fit_block_params(spells)
    log.info(
        "%.1f%% of occupied spells seem to be blocks, of %.0f nights each",
        100 * blocks.share,
        1 / blocks.ending,
    )

    length = col("spell_nights")
    probability = col("blocked_probability")
    too_short = col("too_short")
    by_length = 1 / (
        1 + exp(-blocks.log_odds(length, col("ended"), col("booked_ending"), F.log))
    )
    below_minimum = col("between_free_nights") & (length < col("minimum_nights"))
    judged = (
        spells.withColumn("too_short", below_minimum.eqNullSafe(True))
        .withColumn(
            "blocked_probability",
            greatest(by_length, when(too_short, below_minimum_blocked)),
        )
        .select("*", inline("nights"))
        .drop("nights")
    )
    if reports is not None:
        judged = _calibrate_with_reports(materialize(judged), reports)
    reason = when(too_short, "below_minimum_stay").when(
        by_length > 0.5, "too_long_for_stays"
    )
    return judged.select(
        *NIGHT_KEY,
        "spell_start",
        "spell_nights",
        "blocked_probability",
        when(probability > 0.5, "blocked").otherwise("booked").alias("verdict"),
        when(probability > 0.5, reason.otherwise("like_reported_blocks")).alias(
            "reason"
        ),
        "rate",
        (col("rate") * (1 - probability)).alias("expected_revenue"),
    )


def _calibrate_with_reports(judged: DataFrame, reports: DataFrame) -> DataFrame:
    """Blend each night's probability with the reported share of blocked nights in spells of its kind."""
    count = judged.count() + reports.count()
    known = deduplicate_skewed_listings(
        reports.filter(col("outcome").isin("booked", "blocked")), with_real_date
    )
    known = known.withColumn("outcome", col("outcome") == "blocked")
    outcomes = first_per_key(
        repartition_for_row_count(known, count, *NIGHT_KEY), NIGHT_KEY, ["row_no"]
    )
    probability = col("blocked_probability")
    kind = struct(
        "too_short", "one_edit", floor(log2("spell_nights")), F.round(4 * probability)
    )
    sorted_nights = judged.withColumn("kind", kind)
    tallies = (
        repartition_for_row_count(sorted_nights, count, *NIGHT_KEY)
        .join(outcomes, list(NIGHT_KEY))
        .groupBy("kind")
    )
    # Lengths have under 22 binary digits, so there are only a few hundred kinds.
    tallies = broadcast(
        tallies.agg(
            F.count("*").alias("reported"), count_if("outcome").alias("blocked")
        )
    )
    blended = (zeroifnull("blocked") + MODEL_WEIGHT * probability) / (
        zeroifnull("reported") + MODEL_WEIGHT
    )
    return sorted_nights.join(tallies, "kind", "left").withColumn(
        "blocked_probability", blended
    )


def _build_spells(states: DataFrame) -> DataFrame:
    """Free and occupied spells. An occupied one lists its ``nights``, of which there are no more than dates."""
    by_day = Window.partitionBy("listing_id").orderBy("date")
    flag = col("occupied_flag")
    changed = col("changed_at")

    def flag_beside(step: int) -> Column:
        is_adjacent = datediff(lead("date", step).over(by_day), "date") == step
        return when(is_adjacent, lead(flag, step).over(by_day))

    changed_before = lag(changed).over(by_day)
    same_edit = changed.eqNullSafe(changed_before) | (
        F.abs(changed - changed_before) <= seconds_interval(EDIT_WINDOW_SECONDS)
    )
    continues = coalesce(
        (col("flag_before") == flag) & ((flag == 0) | same_edit), lit(False)
    )
    night = struct("date", coalesce("daily_price", "price").alias("rate"))
    return (
        states.withColumns(
            {"flag_before": flag_beside(-1), "flag_after": flag_beside(1)}
        )
        .withColumn("opens_on", when(~continues, col("date")))
        .withColumn("spell_start", F.max("opens_on").over(by_day))
        .groupBy("listing_id", "minimum_nights", "spell_start", flag)
        .agg(
            F.count("*").cast("int").alias("spell_nights"),
            F.max(changed).isNotNull().alias("one_edit"),
            max_by("flag_after", "date").isNotNull().cast("int").alias("ended"),
            (min_by("flag_before", "date") + max_by("flag_after", "date") == 0).alias(
                "between_free_nights"
            ),
            collect_list(when(flag == 1, night)).alias("nights"),
        )
    )


def _build_occupied_spells(states: DataFrame) -> DataFrame:
    """The occupied spells with ``booked_ending``: the chance of ending after any one night, if guests booked them."""
    flag = col("occupied_flag")
    length = col("spell_nights")
    listing = Window.partitionBy("listing_id")
    # Long spells count only in part towards how busy a listing is, or its blocks would vouch for each other.
    taken = flag * least(length, lit(MAX_STAY_NIGHTS))
    free = (1 - flag) * length
    elsewhere = {
        "taken_elsewhere": F.sum(taken).over(listing) - taken,
        "free_nights": F.sum(free).over(listing),
    }
    spells, market = materialize_with_metrics(
        _build_spells(states).withColumns(elsewhere),
        stay=avg(
            when((flag == 1) & col("one_edit") & (length <= MAX_STAY_NIGHTS), length)
        ),
        occupancy=try_divide(F.sum(taken), F.sum(taken + free)),
    )

    # A few imagined weeks at the market's occupancy steady the figure for short calendars.
    busy_nights = col("taken_elsewhere") + MAX_STAY_NIGHTS * (
        market["occupancy"] or 0.0
    )
    busy = busy_nights / (col("taken_elsewhere") + col("free_nights") + MAX_STAY_NIGHTS)
    no_next_guest = when(col("one_edit"), 1.0).otherwise(1 - busy)
    ending = no_next_guest / greatest(
        lit(market["stay"] or TYPICAL_STAY_NIGHTS), "minimum_nights"
    )
    # Three decimals leave under a thousand values, which bounds the histogram that the fit collects.
    return spells.filter(flag == 1).withColumn(
        "booked_ending", F.round(clip(ending, 0.001, 0.9), 3)
    )


def _fit_block_params(spells: DataFrame) -> BlockParams:
    """Expectation maximization on a histogram of the spells. The first guess counts as one observed block."""
    kinds = spells.groupBy("spell_nights", "ended", "booked_ending").count()
    length, ended, booked_ending, count = (
        np.array(sorted(kinds.collect()), dtype=float).reshape(-1, 4).T
    )
    fit = guess = BlockParams()
    for _ in range(_EM_ITERATIONS):
        blocks = count * np.exp(
            -np.logaddexp(0, -fit.log_odds(length, ended, booked_ending, np.log))
        )
        share = (blocks.sum() + 1) / (count.sum() + 1 / guess.share)
        ending = (blocks @ ended + 1) / (
            blocks @ (length - 1 + ended) + 1 / guess.ending
        )
        fit = BlockParams(float(share), float(min(ending, 1 / MIN_MEAN_BLOCK_NIGHTS)))
    return fit
