import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit

from nightledger.llm import queries
from nightledger.llm.license_scan import scan_licenses
from nightledger.llm.license_templates import DEFAULT_TEMPLATES, FULL_TEXT, NOTICE
from nightledger.llm.templates import compile_template
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    create_edge_case_documents,
    read_parquet_table,
)
from tests.support import assert_rows_equal

LICENSE_PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def expected_row(doc_id: int, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    candidates = product(range(len(words)), LICENSE_PHRASES.items())
    matches = [
        (offset, label)
        for offset, (label, phrase) in candidates
        if words[offset : offset + len(phrase)] == phrase
    ]
    offsets = [offset for offset, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(offsets, default=None),
        max(offsets, default=None),
        ",".join(labels),
    )


def test_query_matches_naive_phrase_search(spark, sample, tmp_path):
    rng = random.Random(0)
    fragments = [
        "MIT",
        "mit",
        "License",
        "apache",
        "General",
        "public",
        "é",
        "_",
        *" \n -. ",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + [
        "ends in MIT",
        "License begins",
        None,
    ]
    texts += read_parquet_table(sample, "documents")["text"].to_pylist()
    pq.write_table(
        documents(spark, texts).withColumn("n_chars", lit(0)).toArrow(),
        tmp_path / "documents.parquet",
    )
    actual = queries.license_findings(spark, str(tmp_path)).toArrow()
    assert_rows_equal(
        actual.drop(["labels", "score"]),
        [expected_row(*id_and_text) for id_and_text in enumerate(texts)],
    )
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in actual.to_pylist()
    )


def test_automaton_matches_equivalent_regex():
    markup = 'a b <<beginOptional>>c <<beginOptional>>a<<endOptional>><<endOptional>> <<var;name="x";words="2">> b'
    optional_block = "<<beginOptional>>c<<endOptional>>"
    automaton = compile_template(f"<<var>> {optional_block} {markup} {optional_block}")
    for letters in map("".join, product("abc", repeat=8)):
        expected = max(
            (
                size
                for size in range(9)
                if re.fullmatch("c?ab(ca?)?.{0,2}bc?", letters[:size])
            ),
            default=0,
        )
        assert (
            automaton.longest_match(letter.encode() for letter in letters) == expected
        )
    assert automaton.openings() == {(b"a", b"b"), (b"c", b"a")}


@pytest.mark.parametrize(
    "markup",
    [
        "a b <<endOptional>>",
        "a b <<beginOptional>>",
        "a b <<what>>",
        "a",
        "a <<var>> b",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        compile_template(markup).openings()


def test_full_text_match_allows_changed_copyright_holder_but_not_terms(spark):
    templates = [
        template for template in DEFAULT_TEMPLATES if template.evidence == FULL_TEXT
    ]
    texts = []
    for template in templates:
        substituted = re.sub(
            r'<<var[^>]*"12">>', "Example Makers & Friends, Inc.", template.markup
        )
        substituted = re.sub(r"<<var[^>]*>>", "x", substituted)
        full_text = re.sub("<<.*?>>", " ", substituted)
        texts += [
            f"intro\n * {full_text}".replace("\n", "\n * "),
            re.sub("<<begin.*?endOptional>>", " ", substituted),
        ]
        texts.append(full_text.replace("IN NO EVENT", "IN ANY EVENT"))
    actual = collect_by_id(scan_licenses(documents(spark, texts)))
    expected = [
        labels
        for template in templates
        for labels in ([template.label], [template.label], [])
    ]
    assert [actual[doc_id]["labels"] for doc_id in range(len(texts))] == expected
    assert actual[0]["score"] == 1 and actual[0]["matches"][0]["start"] == 1


def test_distinguishes_license_versions_and_variants_in_notices(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl",
            "gpl-3.0",
        ],
        "GNU General Public License as published by the Free Software Foundation; either version 2": [
            "gpl",
            "gpl-2.0",
        ],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
        "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa-4.0"],
        "Apache License 2.0. All rights reserved.": [
            "all-rights-reserved",
            "apache",
            "apache-2.0",
        ],
    }
    actual = scan_licenses(documents(spark, notices)).select(
        "doc_id", "labels", "score"
    )
    assert_rows_equal(
        actual,
        [(doc_id, labels, NOTICE) for doc_id, labels in enumerate(notices.values())],
    )


def test_edge_case_rows(spark):
    actual = scan_licenses(
        create_edge_case_documents(spark).withColumn(
            "text", concat("text", lit(" MIT License"))
        )
    )
    assert_rows_equal(
        actual.select("doc_id", "labels"),
        [(row[0], ["mit"] * (row[1] is not None)) for row in EDGE_CASE_ROWS],
    )


def test_empty_input(spark):
    assert_rows_equal(scan_licenses(documents(spark, [])), [])
