import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from nightledger.llm import queries
from nightledger.llm.language_id import (
    fit_language_classifier,
    identify_languages,
    make_codewords,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
    read_parquet_table,
)
from tests.support import assert_rows_equal, collect_dicts, frame


def generate_language_text(language_id: int, seed: int, num_words: int) -> str:
    """Generate text in one of several synthetic languages that share an alphabet and many syllables."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiouä"]
    return generate_text(
        seed, num_words, random.Random(language_id).sample(syllables, 18)
    )


@pytest.fixture(scope="module")
def nine_languages(spark):
    rows = [
        (doc_id, generate_language_text(doc_id % 9, doc_id, 120), f"l{doc_id % 9}", "a")
        for doc_id in range(270)
    ]
    return fit_language_classifier(frame(spark, DOCUMENT_SCHEMA, rows))


def test_classifies_held_out_sample_documents(spark, sample):
    ground_truth = collect_by_id(read_parquet_table(sample, "documents"))
    rows = collect_dicts(queries.document_languages(spark, sample))
    is_correct = [
        row["lang_pred"] == ground_truth[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert (
        len(rows) == len(ground_truth)
        and 0.25 < len(is_correct) / len(rows) < 0.42
        and np.mean(is_correct) > 0.97
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (5, 8), (9, 12), (100, 19)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = make_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance


def test_error_correcting_code_tolerates_inverted_classifiers(spark, nine_languages):
    signs = np.where(np.arange(nine_languages.weights.shape[1]) < 3, -1, 1).astype(
        np.float32
    )
    corrupted_model = replace(nine_languages, weights=nine_languages.weights * signs)
    docs = documents(
        spark,
        (generate_language_text(doc_id % 9, 1000 + doc_id, 25) for doc_id in range(90)),
    )
    assert_rows_equal(
        identify_languages(docs, corrupted_model).select("doc_id", "lang_pred"),
        [(n, f"l{n % 9}") for n in range(90)],
    )


def test_classifies_full_text_and_flags_ambiguous_predictions(spark, nine_languages):
    texts = [
        generate_language_text(1, 0, 45_000)
        + " "
        + generate_language_text(2, 0, 150_000),
        generate_language_text(3, 0, 50),
        "z",
    ]
    actual = collect_by_id(identify_languages(documents(spark, texts), nine_languages))
    assert [actual[doc_id]["lang_pred"] for doc_id in range(2)] == ["l2", "l3"]
    assert [actual[doc_id]["ambiguous"] for doc_id in range(3)] == [False, False, True]


def test_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    rows = collect_dicts(
        identify_languages(docs, fit_language_classifier(docs, most_passages=200))
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    undetermined = [
        (row["doc_id"], row["score"]) for row in rows if row["lang_pred"] == "und"
    ]
    assert set(undetermined) == {(1, 0), (2, 0), (3, 0), (None, 0)}
    assert {
        row["doc_id"]: row["lang_pred"] for row in rows if row["doc_id"] in (4, 5)
    } == {4: "en", 5: "de"}


def test_empty_input_and_single_language(spark):
    untrained_model = fit_language_classifier(documents(spark, []))
    docs = documents(spark, ["words", "123"])
    assert_rows_equal(identify_languages(documents(spark, []), untrained_model), [])
    assert_rows_equal(
        identify_languages(docs, untrained_model).select("lang_pred"),
        [("und",), ("und",)],
    )
    assert_rows_equal(
        identify_languages(docs, fit_language_classifier(docs)),
        [(0, "en", 1.0, False), (1, "und", 0.0, True)],
    )
