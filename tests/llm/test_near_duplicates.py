import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import queries
from nightledger.llm.arrays import GOLDEN_RATIO_64, mix64
from nightledger.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from nightledger.llm.probminhash import (
    probability_jaccard,
    build_shingles,
    compute_signatures,
)
from tests.llm.support import (
    LONG_TEXT,
    documents,
    create_edge_case_documents,
    generate_text,
    read_parquet_table,
)
from tests.support import assert_rows_equal


def compute_shingle_weights(text: str) -> dict[tuple, float]:
    words = re.findall(r"[^\W_]+", text.lower()) or [text]
    counts = Counter(
        tuple(words[offset : offset + 5]) for offset in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard_similarity(x: dict, y: dict) -> float:
    pair_counts = Counter((x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys())
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in pair_counts.items()
        )
        for (x_i, y_i), count_i in pair_counts.items()
        if x_i and y_i
    )


def cluster_by_brute_force(texts: dict[int, str]) -> list[tuple]:
    weights, cluster_ids = {
        doc_id: compute_shingle_weights(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    hashes = {doc_id: set(map(hash, shingles)) for doc_id, shingles in weights.items()}
    for left, right in combinations(texts, 2):
        if cluster_ids[left] != cluster_ids[right] and len(
            hashes[left] & hashes[right]
        ) * 4 > len(hashes[left]):
            if (
                probability_jaccard_similarity(weights[left], weights[right])
                >= 0.8 - 1e-12
            ):
                min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
                cluster_ids = {
                    doc_id: min_id if cluster_id == max_id else cluster_id
                    for doc_id, cluster_id in cluster_ids.items()
                }
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_signatures_approximate_exact_similarity():
    base_text = generate_text(1, 60)
    texts = [
        base_text + " la la" * 40,
        apply_random_edits(base_text, 2, random.Random(0)) * 3,
        "la la la la la la",
        base_text,
    ]
    shingles = build_shingles(pa.array(texts), 5)
    signatures = compute_signatures(shingles, 8192)
    for left, right in combinations(range(4), 2):
        expected = probability_jaccard_similarity(
            compute_shingle_weights(texts[left]), compute_shingle_weights(texts[right])
        )
        assert probability_jaccard(shingles[left], shingles[right]) == pytest.approx(
            expected
        )
        assert (signatures[left] == signatures[right]).mean() == pytest.approx(
            expected + (1 - expected) / 256, abs=0.02
        )


def test_early_stopping_does_not_change_signatures():
    shingles = build_shingles(pa.array(["short", generate_text(2, 30) * 2]), 5)
    for text_index in range(2):
        register_minima = [(math.inf, 0)] * 16
        for seed, rate in zip(*shingles[text_index]):
            arrival_time = 0
            for random_bits in mix64(
                seed + np.arange(1, 600, dtype=np.uint64) * GOLDEN_RATIO_64
            ).tolist():
                arrival_time -= math.log(((random_bits >> 32) + 0.5) / 2**32) / rate
                register = (random_bits >> 8 & 0xFFFFFF) * 16 >> 24
                register_minima[register] = min(
                    register_minima[register], (arrival_time, random_bits & 0xFF)
                )
        assert compute_signatures(shingles, 16)[text_index].tolist() == [
            hash_byte for _, hash_byte in register_minima
        ]


def test_sample_clusters_match_brute_force(spark, sample):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_parquet_table(sample, "documents").to_pylist()
    }
    assert_rows_equal(
        queries.near_duplicate_classes(spark, sample), cluster_by_brute_force(texts)
    )


def test_tiling_large_buckets_preserves_matches_near_threshold(spark, as_if_large):
    rng = random.Random(0)
    passage = generate_text(3, 60)
    texts = [
        apply_random_edits(generate_text(4, 110), rng.choice([1, 2, 2, 3]), rng)
        for _ in range(90)
    ]
    texts += [
        f"{passage} {generate_text(100 + i, rng.randrange(5, 22))}" for i in range(90)
    ]
    texts += [generate_text(5, 100)] * 40
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        LONG_TEXT,
        apply_random_edits(LONG_TEXT, 500, rng),
        LONG_TEXT[: len(LONG_TEXT) * 7 // 10],
    ]
    rng.shuffle(texts)
    expected = cluster_by_brute_force(dict(enumerate(texts)))
    assert 40 < sum(is_representative for *_, is_representative in expected) < 170
    assert_rows_equal(
        find_near_duplicates(documents(spark, texts), SimilarityConfig(block_rows=8)),
        expected,
    )


def test_edge_case_rows(spark):
    representative_rows = [
        (doc_id, doc_id, True) for doc_id in (1, 4, 5, 5, 6, 6, None, None)
    ]
    assert_rows_equal(
        find_near_duplicates(create_edge_case_documents(spark)),
        [*representative_rows, (2, 1, False), (3, 1, False)],
    )


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])
