import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from nightledger.llm import queries
from nightledger.llm.mixing import (
    apply_mixture,
    round_robin_weights,
    weights_by_source,
    plan_mixture,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    read_parquet_table,
)
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    frame,
    settings,
    collect_tuples,
)


def expected_source_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source], remaining_budget = (
                2 * sizes[source],
                remaining_budget - 2 * sizes[source],
            )
            del weights[source]


def assert_valid_mixing_plan(plan: list[dict], docs: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text, _, source in docs
    ]
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in plan
    ) == Counter(doc_sizes)
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    source_sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(source_sizes).items():
        rows, sampling_rate = rows_by_source[source], target / max(
            source_sizes[source], 1
        )
        assert all(
            (row["target"], row["source_size"])
            == pytest.approx((target, source_sizes[source]))
            for row in rows
        )
        assert all(
            row["copies"] in (math.floor(sampling_rate), math.ceil(sampling_rate))
            for row in rows
        )
        assert (
            abs(sum(row["copies"] for row in rows) - sampling_rate * len(rows)) < 1.001
        )
        assert abs(sum(row["taken"] for row in rows) - target) <= max(
            row["size"] for row in rows
        )


def test_sample_mixture_meets_source_targets(spark, sample):
    docs = collect_tuples(read_parquet_table(sample, "documents").drop(["n_chars"]))
    assert_valid_mixing_plan(collect_dicts(queries.source_mixture(spark, sample)), docs)


def test_plan_handles_skewed_source_and_is_independent_of_partitioning(
    spark, as_if_large
):
    sources = ["hot", "hot", "hot", "B", "a", "é", "\uffff", "🙂", None]
    rows = [
        (doc_id, "w " * (doc_id % 7), "en", sources[doc_id % 9])
        for doc_id in range(900)
    ]
    docs = frame(spark, DOCUMENT_SCHEMA, rows)
    plan = plan_mixture(docs, round_robin_weights([3, 1, 2])).toArrow()
    assert_valid_mixing_plan(collect_dicts(plan), rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_rows_equal(
            plan_mixture(docs.orderBy(desc("doc_id")), round_robin_weights([3, 1, 2])),
            plan,
        )


def test_mixture_respects_source_weights_and_varies_by_seed(spark):
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, "two words", "en", "abc"[doc_id % 3]) for doc_id in range(120)],
    )
    mixtures = [
        apply_mixture(
            docs,
            plan_mixture(
                docs, weights_by_source({"a": 1, "b": 5}), volume=0.5, seed=seed
            ),
        ).toArrow()
        for seed in (1, 2)
    ]
    assert all(
        Counter(mixture["source"].to_pylist()) == {"a": 10, "b": 50}
        for mixture in mixtures
    )
    assert mixtures[0].column_names == docs.columns and Counter(
        collect_tuples(mixtures[0])
    ) != Counter(collect_tuples(mixtures[1]))


def test_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    plan = plan_mixture(docs, round_robin_weights([3, 1, 2]))
    assert_valid_mixing_plan(collect_dicts(plan), EDGE_CASE_ROWS)
    mixture = apply_mixture(docs, plan)
    assert (
        mixture.columns == docs.columns and mixture.filter("source = 'a'").count() == 10
    )


def test_empty_input(spark):
    assert_rows_equal(plan_mixture(documents(spark, []), round_robin_weights([1])), [])
