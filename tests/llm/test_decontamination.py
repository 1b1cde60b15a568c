import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from nightledger.llm import queries
from nightledger.llm.latent_space import Passages, compute_idf, fit_term_vectors
from nightledger.llm.words import normalize_words
from tests.llm.support import documents, generate_text

BENCHMARK_SCHEMA = "item_id bigint, text string"


def perturb_text(text: str, edit_rate: float, rng: random.Random) -> str:
    """Apply a random substitution, deletion or insertion at each word with probability ``edit_rate``."""
    edits = (
        lambda word: generate_text(rng.random(), 1),
        lambda word: "",
        lambda word: f"{word} {generate_text(rng.random(), 1)}",
    )
    return " ".join(
        rng.choice(edits)(word) if rng.random() < edit_rate else word
        for word in text.split()
    )


def test_randomized_svd_finds_leading_singular_vectors(spark):
    rng = random.Random(0)
    topics = [generate_text(seed, 25).split() for seed in range(5)]
    texts = [" ".join(rng.choices(topics[i % 5], k=70)) for i in range(100)]
    docs = documents(spark, texts).withColumn("emphasis", lit(1.0)).repartition(3)
    vocabulary = np.unique(normalize_words(pa.array(texts)).hashes())
    word_ids = Passages.of(pa.array(texts), pd.Index(vocabulary)).words()
    term_counts = (word_ids[:, :, None] == np.arange(len(vocabulary))).sum(axis=1)

    idf = compute_idf(docs, vocabulary)
    assert idf[:-1] == pytest.approx(
        np.log((len(term_counts) + 2) / ((term_counts > 0).sum(axis=0) + 1))
    )
    embeddings = term_counts @ fit_term_vectors(docs, vocabulary, idf, rank=5)[:-1]
    exact_vectors = np.linalg.svd(term_counts * idf[:-1], full_matrices=False)[0][:, :5]
    assert np.linalg.svd(exact_vectors.T @ np.linalg.qr(embeddings)[0])[
        1
    ] == pytest.approx(np.ones(5), abs=1e-3)
