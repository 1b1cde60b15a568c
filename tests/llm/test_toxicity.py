"""The insults in this file are synthetic test data."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from nightledger.llm import queries
from nightledger.llm.text_cnn import TextNetwork, encode, train_network
from nightledger.llm.toxicity import calibrate_thresholds, screen_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
    read_parquet_table,
)
from tests.support import assert_rows_equal, collect_dicts, frame

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_text_with_phrase(phrase: str, seed: int, num_words: int = 40) -> str:
    words = generate_text(seed, num_words).split()
    words.insert(random.Random(seed).randrange(num_words), phrase)
    return " ".join(words)


def test_predicts_held_out_sample_labels(spark, sample):
    labels = collect_by_id(read_parquet_table(sample, "labels"))
    rows = collect_dicts(queries.toxicity_scores(spark, sample))
    assert len(rows) == read_parquet_table(sample, "documents").num_rows
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    scores, toxic = np.array(
        [(row["score"], labels[row["doc_id"]]["toxic"]) for row in held_out_rows]
    ).T
    assert (scores[toxic == 1, None] > scores[toxic == 0]).mean() > 0.9 and (
        (scores >= 0.5) == toxic
    ).mean() > 0.92


def test_gradients_match_finite_differences():
    texts = encode(
        pa.array(
            [
                (
                    generate_text_with_phrase("grumbler", n, 6)
                    if n % 2
                    else generate_text(n, 6)
                )
                for n in range(20)
            ]
        )
    )
    labels = np.arange(20) % 2
    rng = np.random.default_rng(0)
    layers = vars(train_network(texts, labels))
    network = TextNetwork(
        **{
            name: rng.normal(0, 0.3, layer.shape) * (layer != 0)
            for name, layer in layers.items()
        }
    )
    embedding_indices, gradient = network.gradients(texts, labels)

    def compute_loss(model: TextNetwork) -> float:
        return -np.log(np.abs(1 - labels - model.scores(texts))).sum()

    for name, layer in vars(network).items():
        step = rng.normal(0, 1e-7, layer.shape) * (layer != 0)
        expected_delta = (
            getattr(gradient, name)
            * (step[embedding_indices] if name == "embeddings" else step)
        ).sum()
        assert compute_loss(replace(network, **{name: layer + step})) - compute_loss(
            network
        ) == pytest.approx(expected_delta, rel=1e-3)


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    texts = encode(
        pa.array(
            [
                generate_text_with_phrase(("lost get", "get lost")[i % 2], i, 12)
                for i in range(3000)
            ]
        )
    )
    labels = np.arange(3000) % 2
    assert (
        (train_network(texts[:2600], labels[:2600]).scores(texts[2600:]) >= 0.5)
        == labels[2600:]
    ).mean() > 0.95


def test_scores_full_text_independently_of_language(spark):
    texts = [
        (
            generate_text_with_phrase("you grumbler", i)
            if i % 4 == 0
            else generate_text(i, 40)
        )
        for i in range(200)
    ]
    docs_df = documents(spark, [*texts, LONG_TEXT, f"{LONG_TEXT} You GRUMBLER!"])
    labels_df = frame(spark, LABEL_SCHEMA, [(i, int(i % 4 == 0)) for i in range(160)])
    scored_table = screen_toxicity(docs_df, labels_df).toArrow()
    rows = collect_by_id(scored_table)
    assert [rows[i]["rejected"] for i in range(160, 200)] == [
        i % 4 == 0 for i in range(160, 200)
    ]
    assert rows[201]["score"] > 10 * rows[200]["score"]
    multilingual_df = docs_df.withColumn(
        "lang", (col("doc_id") % 3).cast("string")
    ).repartition(3)
    rescored_rows = collect_by_id(screen_toxicity(multilingual_df, labels_df))
    assert all(
        rescored_rows[doc_id]["score"] == pytest.approx(row["score"], abs=1e-6)
        for doc_id, row in rows.items()
    )


def test_calibrates_threshold_per_language(spark):
    groups = [
        ("low", 0.05, 0, 30),
        ("low", 0.3, 1, 30),
        (None, 0.7, 0, 30),
        (None, 0.9, 1, 30),
        ("few", 0.1, 1, 1),
    ]
    rows = [
        (lang, score, toxic)
        for lang, score, toxic, count in groups
        for _ in range(count)
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    labelled_df = frame(
        spark, "doc_id bigint, lang string, score double, toxic int", rows_with_ids
    )
    assert_rows_equal(
        calibrate_thresholds(labelled_df.drop("toxic"), labelled_df),
        [("low", 19 / 64), (None, 45 / 64), ("few", 0.5)],
    )


def test_handles_edge_case_rows(spark, as_if_large):
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(1, 0), (2, None), (3, 7), (4, 0), (5, 0), (5, 1), (6, 0), (None, 1), (77, 1)],
    )
    rows = collect_dicts(screen_toxicity(create_edge_case_documents(spark), labels_df))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row["score"] <= 1 and row["rejected"] == (row["doc_id"] == 5)
        for row in rows
    )


def test_handles_empty_documents_and_labels(spark):
    labels_df = frame(spark, LABEL_SCHEMA, [])
    assert_rows_equal(screen_toxicity(documents(spark, []), labels_df), [])
    assert_rows_equal(
        screen_toxicity(documents(spark, ["text", None]), labels_df).select("rejected"),
        [(False,)] * 2,
    )
