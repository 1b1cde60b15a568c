import random

from nightledger.llm import queries
from nightledger.llm.exact_duplicates import FIRST_DIGIT_BYTES, find_exact_duplicates
from tests.llm.support import (
    LONG_TEXT,
    documents,
    create_edge_case_documents,
    run_sql,
    read_parquet_table,
)
from tests.support import assert_rows_equal


def test_sample_matches_reference_sql(spark, sample):
    expected = run_sql(
        "exact_duplicate_groups", read_parquet_table(sample, "documents")
    )
    assert_rows_equal(queries.exact_duplicate_groups(spark, sample), expected)


def test_distinguishes_texts_differing_at_radix_digit_boundaries(spark, as_if_large):
    boundary_sizes = [
        size + offset
        for size in (FIRST_DIGIT_BYTES, 17 * FIRST_DIGIT_BYTES)
        for offset in (-2, -1, 0, 1)
    ]
    texts = [
        char * size + suffix
        for char in "xXy"
        for size in boundary_sizes
        for suffix in ("", "a", "A", "é", "É", "\0", " ")
    ]
    texts += [
        LONG_TEXT,
        LONG_TEXT.upper(),
        LONG_TEXT + ".",
        "K",
        "k",
        "\N{KELVIN SIGN}",
        *["hot " * 400] * 700,
    ]
    random.Random(0).shuffle(texts)
    docs = documents(spark, texts)
    assert_rows_equal(
        find_exact_duplicates(docs), run_sql("exact_duplicate_groups", docs.toArrow())
    )


def test_edge_case_rows(spark):
    empty_text_rows = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    singleton_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 6, 6, None)]
    assert_rows_equal(
        find_exact_duplicates(create_edge_case_documents(spark)).drop("text_sha256"),
        empty_text_rows + singleton_rows + [(5, 5, 2, True)] * 2,
    )


def test_empty_input(spark):
    assert_rows_equal(find_exact_duplicates(documents(spark, [])), [])
