"""Latent semantic analysis of passages: TF-IDF vectors, reduced by a distributed randomized SVD.

See Deerwester et al., "Indexing by Latent Semantic Analysis" (1990), and Halko, Martinsson and Tropp, "Finding
Structure with Randomness" (2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, coalesce, collect_list, zip_with

from nightledger.llm.arrays import enumerate_runs, run_starts
from nightledger.llm.batches import Columns, map_partitions
from nightledger.llm.words import normalize_words

# A passage is two consecutive blocks of this many words, so adjacent passages overlap by half.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

_OVERSAMPLING, _POWER_STEPS = 16, 1
_BLOCKS_PER_BATCH = 128
_TERMS_PER_SLICE = 16


@dataclass(frozen=True)
class Passages:
    """The passages of a batch of texts, encoded as term ids. Out-of-vocabulary words and padding have id -1.

    Passage ``p`` consists of ``blocks[first[p]]`` and the next block, and starts at word ``start[p]`` of text
    ``text[p]``. The term ids of text ``t`` are ``terms[bounds[t]:bounds[t + 1]]``.
    """

    terms: np.ndarray
    bounds: np.ndarray
    blocks: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pd.Index) -> "Passages":
        words = normalize_words(texts)
        term_ids = vocabulary.get_indexer(words.hashes())
        block_counts = np.maximum(-(-words.counts // BLOCK_WORDS), 2)
        text_idx, block_idx = enumerate_runs(block_counts)
        blocks = np.full((len(text_idx), BLOCK_WORDS), -1)
        blocks[
            np.arange(BLOCK_WORDS)
            < (words.counts[text_idx] - block_idx * BLOCK_WORDS)[:, None]
        ] = term_ids
        first_idx = np.flatnonzero(block_idx < block_counts[text_idx] - 1)
        return cls(
            term_ids,
            words.bounds,
            blocks,
            first_idx,
            text_idx[first_idx],
            block_idx[first_idx] * BLOCK_WORDS,
        )

    def of_text(self, text_idx: int) -> np.ndarray:
        return self.terms[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def words(self) -> np.ndarray:
        """Return one row of term ids per passage."""
        return np.hstack([self.blocks[self.first], self.blocks[self.first + 1]])

    def sum(self, vectors: np.ndarray) -> np.ndarray:
        """Sum the term vectors of each passage. The last row of ``vectors`` is used for id -1 and must be zero."""
        starts = range(0, len(self.blocks), _BLOCKS_PER_BATCH)
        sums = [
            vectors.take(self.blocks[start : start + _BLOCKS_PER_BATCH].T, axis=0).sum(
                axis=0
            )
            for start in starts
        ]
        sums = np.concatenate(sums)
        return sums[self.first] + sums[self.first + 1]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + 1e-30)[:, None]


def compute_idf(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute each term's smoothed IDF over all texts, with a trailing 0 for out-of-vocabulary words.

    The IDF is ln((passages + 1) / (passages containing the term + 1)). The passage count includes one extra empty
    passage, which keeps the weight positive even for a term that occurs in every real passage.
    """

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = pd.Index(vocabulary)
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in chunks:
            passage_terms = np.sort(
                Passages.of(chunk["text"], index).words().astype(np.int32)
            )
            counts += np.bincount(
                passage_terms[np.diff(passage_terms, prepend=-1) != 0],
                minlength=len(counts),
            )
            counts[-1] += len(passage_terms)
        yield {"term": np.flatnonzero(counts), "passages": counts[counts > 0]}

    counts_df = (
        map_partitions(
            texts.select("text"), count_partition, "term bigint, passages bigint"
        )
        .groupBy("term")
        .sum("passages")
    )
    term_ids, passage_counts = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    counts = np.bincount(term_ids, passage_counts, len(vocabulary) + 1)
    return np.append(np.log((counts[-1] + 2) / (counts[:-1] + 1)), 0)


def fit_term_vectors(
    texts: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, rank: int
) -> np.ndarray:
    """Fit one vector per term, such that summing a passage's term vectors gives its latent-space embedding.

    ``texts`` must have ``text`` and ``emphasis``, a weight applied to that text's passages. Starting from a random thin
    basis, each pass over the data multiplies the basis by A'A, where A is the passages' TF-IDF matrix. Only the basis
    (vocabulary size times rank) is collected to the driver. Components with far more than a single passage's weight are
    damped so that common words do not dominate cosine similarity.
    """
    num_columns = min(rank + _OVERSAMPLING, len(weights))
    product = np.random.default_rng(0).normal(size=(len(weights), num_columns))
    for _ in range(_POWER_STEPS + 2):
        basis = np.linalg.qr(product)[0]
        product = _gram_product(texts, vocabulary, weights, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    damping = np.sqrt(eigenvalues[-rank:] + PASSAGE_WORDS * np.mean(weights**2))
    return (weights[:, None] * (basis @ eigenvectors[:, -rank:]) / damping).astype(
        np.float32
    )


def _gram_product(
    texts: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    basis_bc = texts.sparkSession.sparkContext.broadcast(
        (weights[:, None] * basis).astype(np.float32)
    )

    def multiply_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = pd.Index(vocabulary)
        total = np.zeros(basis_bc.value.shape)
        for chunk in chunks:
            passages = Passages.of(chunk["text"], index)
            projections = (
                passages.sum(basis_bc.value)
                * chunk["emphasis"].to_numpy()[passages.text, None]
            )
            term_ids = passages.words().ravel()
            order = np.argsort(term_ids, kind="stable")[
                np.count_nonzero(term_ids < 0) :
            ]
            for batch_idx in np.array_split(order, len(order) // 4096 + 1):
                starts = run_starts(term_ids[batch_idx])
                total[term_ids[batch_idx[starts]]] += np.add.reduceat(
                    projections[batch_idx // PASSAGE_WORDS], starts
                )
        for start in range(0, len(total), _TERMS_PER_SLICE):
            yield {
                "start": [start],
                "values": [total[start : start + _TERMS_PER_SLICE].ravel()],
            }

    def add_arrays(total: Column, values: Column) -> Column:
        return zip_with(total, values, lambda acc, x: coalesce(acc + x, x))

    slices = map_partitions(
        texts.select("text", "emphasis"),
        multiply_partition,
        "start int, values array<double>",
    )
    summed = aggregate(
        collect_list("values"), array().cast("array<double>"), add_arrays
    )
    product = (
        slices.groupBy("start")
        .agg(summed.alias("values"))
        .toArrow()
        .sort_by("start")["values"]
    )
    basis_bc.destroy()
    return weights[:, None] * product.combine_chunks().flatten().to_numpy().reshape(
        basis.shape
    )
