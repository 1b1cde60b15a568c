import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from nightledger.model.listings import merge_details
from nightledger.operators import joins, selection, sizing
from nightledger.operators.components import connected_components
from nightledger.operators.dedup import (
    first_non_null_per_key,
    first_per_key,
    last_per_key,
)
from nightledger.operators.merge import diff_rows, filter_newer_changes
from nightledger.operators.numbering import with_row_number
from nightledger.operators.quantiles import exact_quantiles
from nightledger.operators.selection import Selection
from nightledger.operators.sequences import TwoLevelWindow, as_of_join
from nightledger.operators.similarity import find_closest_text
from nightledger.storage.scratch import materialize
from tests.plain_python import edit_distance, find_connected_components
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    frame,
    settings,
    create_source_df,
    collect_tuples,
)

DUPLICATE_KEY_ROWS = [
    (1, 5, "late", 1.0),
    (1, 2, None, 2.0),
    (1, 3, "", None),
    (None, 9, "b", 3.0),
    (None, 4, "a", None),
]


@pytest.fixture
def repeats(spark):
    return frame(
        spark, "key bigint, place bigint, name string, price double", DUPLICATE_KEY_ROWS
    )


def test_first_and_last_per_key_keep_entire_rows(repeats):
    assert_rows_equal(
        first_per_key(repeats, ["key"], ["place"], F.count("*")),
        [(*DUPLICATE_KEY_ROWS[1], 3), (*DUPLICATE_KEY_ROWS[4], 2)],
    )
    assert_rows_equal(
        last_per_key(repeats, ["key"], ["place", "name"]),
        [DUPLICATE_KEY_ROWS[0], DUPLICATE_KEY_ROWS[3]],
    )


def test_first_non_null_values_may_come_from_different_rows(repeats):
    assert_rows_equal(
        first_non_null_per_key(repeats, "key", "place", ["name", "price"]),
        [(1, "", 2.0)],
    )


def test_null_key_is_always_reported_as_missing(spark, repeats):
    assert_rows_equal(joins.find_missing_keys(repeats, repeats, ["key"]), [(None, 2)])
    assert_rows_equal(
        joins.find_missing_keys(repeats, frame(spark, "key bigint", [(2,)]), ["key"]),
        [(1, 3), (None, 2)],
    )


@pytest.mark.parametrize("count", [0, 1, 5, 3000])
def test_row_numbers_are_contiguous_across_partitions(spark, as_if_large, count):
    values = random.Random(count).sample(range(-(10**15), 10**15), count)
    numbered_df = with_row_number(
        frame(spark, "value bigint", zip(values)).repartition(5),
        ["value"],
        "number",
        after=10,
    )
    assert_rows_equal(numbered_df, zip(sorted(values), itertools.count(11)))


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("nulls_match", [True, False])
def test_salting_skewed_keys_on_either_side_preserves_join_results(
    spark, as_if_large, how, nulls_match
):
    left = list(enumerate([1] * 40 + [2] + [3] * 9 + [4] * 8 + [5] + [None] * 7))
    right = list(enumerate([1] + [2] * 4 + [3] * 30 + [6] * 9 + [None] * 5))
    expected = []
    for a, key in left:
        matches = [
            b
            for b, right_key in right
            if right_key == key and (nulls_match or key is not None)
        ]
        expected += [(a, key, b) for b in matches or [None] * (how == "left")]
    input_dfs = frame(spark, "a bigint, key bigint", left), frame(
        spark, "b bigint, key bigint", right
    )
    assert_rows_equal(
        joins.salted_many_to_many_join(
            *input_dfs, ["key"], "a", "b", how, nulls_match
        ).select("a", "key", "b"),
        expected,
    )
    assert_rows_equal(
        joins.salted_lookup_join(*input_dfs, ["key"], ["a"], how, nulls_match).select(
            "a", "key", "b"
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_key_with_high_join_fanout_is_spread_across_partitions(spark, threshold):
    rows = [{"id": n if n < 3000 else None} for n in range(6000)]
    listings_df, details_df = (
        materialize(create_source_df(spark, source, rows))
        for source in ("listings", "listings_details")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        partition_sizes = [
            size
            for _, size in collect_tuples(
                merge_details(listings_df, details_df)
                .groupBy(spark_partition_id())
                .count()
            )
        ]
    assert (
        sum(partition_sizes) == 3000**2 + 3000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_selection_prefilters_most_rows_and_stays_exact_when_saturated(
    spark, monkeypatch
):
    df = spark.range(200_000)
    sparse_selection = Selection.of(df.filter(col("id") % 100 == 0), "id")
    assert 2000 <= sparse_selection.sieve(df).count() < 10_000
    assert_rows_equal(
        sparse_selection.fetch(df), [(n,) for n in range(0, 200_000, 100)]
    )
    monkeypatch.setattr(selection, "MOST_PAGES", 1)
    assert_rows_equal(
        Selection.of(df.filter(col("id") > 2), "id").exclude(df), [(0,), (1,), (2,)]
    )


def test_keys_beyond_heavy_key_limit_are_still_joined(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "HEAVY_KEY_LIMIT", 2)
    df = spark.range(100).withColumn("key", col("id") % 10)
    lookup_df = spark.range(10).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = joins.salted_lookup_join(df, lookup_df, ["key"], ["id"])
    assert_rows_equal(
        joined_df.select("id", "value"), [(n, -(n % 10)) for n in range(100)]
    )


def test_skewed_key_is_spread_across_partitions(spark, as_if_large):
    df = spark.range(8000).withColumn(
        "key", when(col("id") < 4000, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(8000).select(col("id").alias("key"), lit(1).alias("value"))
    partition_sizes_df = (
        joins.salted_lookup_join(df, lookup_df, ["key"], ["id"])
        .groupBy(spark_partition_id())
        .agg(F.sum("value"))
    )
    assert max(size for _, size in collect_tuples(partition_sizes_df)) < 1600


def test_exploded_rows_are_measured_before_broadcast(spark):
    small_df = spark.range(10)
    exploded_df = small_df.select(explode(sequence(lit(0), "id")))
    assert sizing.fits_broadcast(small_df)
    assert not sizing.fits_broadcast(spark.range(10**9))
    assert not sizing.fits_broadcast(exploded_df)
    assert sizing.measure_for_broadcast(exploded_df)[1]


def test_two_level_window_crosses_bucket_boundaries(spark):
    rng = random.Random(3)
    rows = [
        (key, time, rng.choice([None, 1, 2]))
        for key in range(3)
        for time in sorted(rng.sample(range(200), 40))
    ]
    window = TwoLevelWindow(["key"], ["time"], expr("time div 10"))
    result_df = window.with_previous(
        frame(spark, "key int, time int, value int", rows), "value", "before"
    )
    result_df = window.with_position(
        window.with_next(result_df, "value", "after"), "position"
    )
    expected = []
    for _, group in itertools.groupby(rows, lambda row: row[0]):
        group = list(group)
        values = [None, *(row[2] for row in group), None]
        expected += [
            (*row, values[position - 1], values[position + 1], position)
            for position, row in enumerate(group, 1)
        ]
    assert_rows_equal(result_df, expected)


def test_as_of_join_uses_latest_version_even_if_value_is_null(spark, as_if_large):
    events = [(n, 1, n) for n in range(12)] + [(20, 2, 4), (21, 2, 5), (22, 3, 0)]
    events_df = frame(spark, "id int, key int, at int", events)
    versions_df = frame(
        spark,
        "key int, at int, price int",
        [(1, None, 10), (1, 4, None), (1, 8, 30), (2, 5, 50)],
    )
    expected = [
        *enumerate([10] * 4 + [None] * 4 + [30] * 4),
        (20, None),
        (21, 50),
        (22, None),
    ]
    assert_rows_equal(
        as_of_join(events_df, versions_df, ["key"], "at", "id").select("id", "price"),
        expected,
    )


def test_only_newer_changes_replace_stored_rows(spark):
    schema = "key int, version int, value string"
    stored_df = frame(
        spark,
        schema,
        [(1, None, "loaded"), (2, 5, "newer"), (3, 5, "same"), (4, None, "untouched")],
    )
    changes_df = frame(
        spark, schema, [(1, 1, None), (2, 4, "late"), (3, 5, "same"), (5, 1, "new")]
    )
    newer_df = filter_newer_changes(stored_df, changes_df, ["key"], ["version"])
    assert_rows_equal(
        newer_df.withColumn("before", col("before.value")),
        [(1, 1, None, "loaded"), (5, 1, "new", None)],
    )
    added_df, removed_df = diff_rows(stored_df, changes_df)
    assert {key for key, *_ in collect_tuples(added_df)} == {1, 2, 5} and {
        key for key, *_ in collect_tuples(removed_df)
    } == {1, 2, 4}


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(5)
    groups = {
        None: [rng.lognormvariate(4, 1) for _ in range(2001)],
        1: [
            rng.choice([-80.0, -0.0, 0.0, 1e-300, 80.0, 80.01, 1e300])
            for _ in range(500)
        ],
        2: [7.0],
        3: [-3.0, 1000.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (2, None),
        (4, None),
    ]
    quantiles = {"lowest": 0, "p25": 0.25, "median": 0.5, "p95": 0.95, "highest": 1}
    expected = [
        (key, len(values), *np.quantile(values, [*quantiles.values()]).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(
            frame(spark, "key int, value double", rows), ["key"], "value", quantiles
        ),
        expected,
    )


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    rng = random.Random(8)
    chain = rng.sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1100)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    root_by_node = find_connected_components(itertools.chain(*edges), edges)
    result_df = connected_components(
        frame(spark, "a bigint, b bigint", [*edges, (303, None)]), "a", "b"
    )
    assert_rows_equal(
        result_df, [(node, root) for node, root in root_by_node.items() if node != root]
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(node, node // 2) for node in range(2, 40)],
        [(9, 1), (9, 2), (8, 2), (8, 3)],
        [(2, 1), (3, 1)],
        [],
    ],
    ids=["only_chains", "only_forks", "a_star", "nothing"],
)
def test_connected_components_handles_graphs_that_skip_steps(spark, as_if_large, edges):
    root_by_node = find_connected_components(itertools.chain(*edges), edges)
    result_df = connected_components(
        frame(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert_rows_equal(
        result_df, [(node, root) for node, root in root_by_node.items() if node != root]
    )


@pytest.mark.parametrize("max_distance", [1, 3])
def test_closest_text_matches_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    texts, candidates = (
        {"".join(rng.choices("abé🌿", k=rng.randrange(14))) for _ in range(size)}
        for size in (400, 40)
    )
    best_matches = {
        text: min(
            (edit_distance(text, candidate), candidate) for candidate in candidates
        )
        for text in texts
    }
    expected = [
        (text, candidate, distance)
        for text, (distance, candidate) in best_matches.items()
        if distance <= max_distance
    ]
    assert len(Counter(distance for *_, distance in expected)) == max_distance + 1
    input_dfs = (
        frame(spark, "name string", zip(names)) for names in (texts, candidates)
    )
    assert_rows_equal(find_closest_text(*input_dfs, "name", max_distance), expected)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_repartitioned_join_matches_equi_join(
    spark, as_if_large, monkeypatch, how, nulls_match
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    keys = [(a, b) for a in (None, 1, 2, 3) for b in (None, 0.0, -0.0, 1.5, 2.5)]
    left_df = frame(
        spark, "own int, a int, b double", [(n, *key) for n, key in enumerate(keys)]
    )
    right_df = frame(
        spark,
        "theirs int, a bigint, b double",
        [(n, *key) for n, key in enumerate(keys[:12])],
    )
    joined_df = joins.repartitioned_join(
        left_df, right_df, ["a", "b"], len(keys), how, nulls_match
    )
    assert_rows_equal(
        joined_df, joins.equi_join(left_df, right_df, ["a", "b"], how, nulls_match)
    )
    assert (
        get_final_plan(joined_df).count("- Exchange") == 2
        and joined_df.rdd.getNumPartitions() == 10
    )
