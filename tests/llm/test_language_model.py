import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, median

from nightledger.llm import item_counts, queries
from nightledger.llm.language_model import context_tree_scores, unigram_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
    run_sql,
    read_parquet_table,
)
from tests.support import assert_rows_equal, collect_dicts


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (in-byte bit prefix, context bytes nearest first, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (
                bits[:bit_index],
                data[offset - depth : offset][::-1],
                int(bits[bit_index]),
            )
            for bit_index in range(8)
        )


def log_weighted(counts: Counter, depth: int) -> float:
    """Compute the context tree weighting (CTW) log probability of one tree's bits from the recursive definition."""
    zeros, ones = (
        sum(count for (_, bit), count in counts.items() if bit == value)
        for value in (0, 1)
    )
    kt_log_prob = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if not depth or not counts:
        return kt_log_prob
    children = defaultdict(Counter)
    for (context, bit), count in counts.items():
        children[context[0]][context[1:], bit] = count
    split_log_prob = sum(log_weighted(child, depth - 1) for child in children.values())
    return max(kt_log_prob, split_log_prob) + math.log(
        (1 + math.exp(-abs(kt_log_prob - split_log_prob))) / 2
    )


@pytest.mark.parametrize("depth, resident", [(2, 1 << 20), (4, 20)])
def test_scores_are_ratios_of_weighted_probabilities(
    spark, monkeypatch, as_if_large, depth, resident
):
    monkeypatch.setattr(item_counts, "RESIDENT_ITEMS", resident)
    texts = [
        "Abracadabra " * 9,
        generate_text(1, 12),
        "",
        "cadabra é",
        None,
        "unseen 字\0",
    ]
    trees = defaultdict(Counter)
    for prefix, context, bit in (
        bit_context
        for text in texts[:3]
        for bit_context in iter_bit_contexts(text, depth)
    ):
        trees[prefix][context, bit] += 1
    actual = collect_by_id(
        context_tree_scores(documents(spark, texts), col("doc_id") < 3, depth)
    )
    for doc_id, text in enumerate(texts):
        expected_log_prob = sum(
            log_weighted(trees[prefix] + Counter([(context, bit)]), depth)
            - log_weighted(trees[prefix], depth)
            for prefix, context, bit in iter_bit_contexts(text, depth)
        )
        row = actual[doc_id]
        assert row["score"] == pytest.approx(expected_log_prob / math.log(10)) and row[
            "n_bytes"
        ] == len((text or "").encode())
        assert row["bits_per_byte"] == pytest.approx(
            -expected_log_prob / math.log(2) / (row["n_bytes"] + 1)
        )


def test_sample_matches_reference_sql_and_held_out_texts_compress(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(item_counts, "RESIDENT_ITEMS", 5000)
    docs = read_parquet_table(sample, "documents")
    is_training = pa.array(
        [
            zlib.crc32(str(doc_id).encode()) % 5 != 1
            for doc_id in docs["doc_id"].to_pylist()
        ]
    )
    actual = spark.createDataFrame(
        queries.language_model_scores(spark, sample).toArrow()
    )
    unigrams = actual.withColumns(
        {"training": ~col("held_out"), "score": col("base_score")}
    )
    expected = run_sql("unigram_scores", docs.append_column("training", is_training))
    assert_rows_equal(unigrams.select(*expected.column_names), expected)
    assert actual.filter("held_out").agg(median("bits_per_byte")).first()[0] < 2.6


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = context_tree_scores(
        documents(spark, ["some text", None]), lit(None).cast("boolean")
    )
    assert_rows_equal(scores.select("training", "bits_per_byte"), [(False, 8.0)] * 2)


@pytest.mark.parametrize("score", [context_tree_scores, unigram_scores])
def test_edge_case_rows(spark, score):
    rows = collect_dicts(score(create_edge_case_documents(spark), col("doc_id") > 3))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(-math.inf < row["score"] < 0 for row in rows)
    assert len({row["score"] for row in rows if row["doc_id"] in (1, 2)}) == 1


@pytest.mark.parametrize("score", [context_tree_scores, unigram_scores])
def test_empty_input(spark, score):
    assert_rows_equal(score(documents(spark, []), lit(True)), [])
