"""Text scoring with count-based language models: byte-level context-tree weighting (CTW) and word unigrams."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, shiftright, signum

from nightledger.llm.batches import Columns, map_partitions
from nightledger.llm.context_tree import (
    Decisions,
    Level,
    extract_byte_ngrams,
    parent_keys,
)
from nightledger.llm.item_counts import count_items, sum_item_values
from nightledger.llm.words import NOT_SPACE, split_words
from nightledger.storage.scratch import materialize, materialize_with_metrics

# Partition the tree into branches by this many nearest context bytes. The levels above have at most 257 * 255 nodes.
_BRANCH_DEPTH = 2
# A branch holds at most 256 ** (depth - 1) n-grams and must fit in a single task's memory.
MAX_CONTEXT_DEPTH = 4


def context_tree_scores(
    docs: DataFrame, training: Column, depth: int = MAX_CONTEXT_DEPTH
) -> DataFrame:
    """Score each text with a CTW model of up to ``depth`` context bytes, fitted on all ``training`` rows.

    Expects ``doc_id`` and ``text``, and applies ASCII lowercasing to the text. Returns one row per input row with
    ``doc_id``, ``training``, ``n_bytes``, ``score`` (the log10 probability of the bytes and the end-of-text marker) and
    ``bits_per_byte`` (the mean code length, counting the marker as a byte).

    Null text is treated as empty, and long texts are not truncated. Rows where ``training`` is null are excluded from
    training. Duplicate rows are each counted, and ids may be null. Empty input produces empty output. With no training
    rows, every byte costs eight bits.
    """
    if not _BRANCH_DEPTH <= depth <= MAX_CONTEXT_DEPTH:
        raise ValueError(
            f"The depth has to be between {_BRANCH_DEPTH} and {MAX_CONTEXT_DEPTH} bytes."
        )
    texts = _with_training_flag(docs, training)
    extract_items = partial(_lower_case_ngrams, depth=depth)
    code_lengths = _compute_code_lengths(count_items(texts, extract_items), depth)
    return sum_item_values(texts, extract_items, code_lengths, ["bits"]).select(
        "doc_id",
        "training",
        (col("items") - 1).alias("n_bytes"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("items")).alias("bits_per_byte"),
    )


def unigram_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Score each text with a unigram model fitted on all ``training`` rows, using add-0.5 smoothing.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Returns one row per input
    row with ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``score`` (the log10 probability). Edge cases are handled as in ``context_tree_scores``.
    """
    texts = _with_training_flag(docs, training)
    count = col("count")
    counts, metrics = materialize_with_metrics(
        count_items(texts, _hash_tokens), tokens=F.sum(count), kinds=count_if(count > 0)
    )
    num_train_tokens = metrics["tokens"] or 0
    probability = (count + 0.5) / (num_train_tokens + 0.5 * (metrics["kinds"] + 1))
    token_scores = counts.select(
        "item", "uses", log10(probability).alias("score"), signum(count).alias("known")
    )
    return sum_item_values(
        texts, _hash_tokens, token_scores, ["score", "known"]
    ).select(
        "doc_id",
        "training",
        col("items").alias("n_tokens"),
        col("known").cast("bigint").alias("n_known"),
        lit(num_train_tokens).cast("bigint").alias("train_tokens"),
        "score",
    )


def _with_training_flag(docs: DataFrame, training: Column) -> DataFrame:
    return docs.select("doc_id", training.eqNullSafe(True).alias("training"), "text")


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes followed by 0 as the end token, along with the per-text offsets."""
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    return np.insert(
        words.hashes().view(np.int64), words.bounds[1:], 0
    ), words.bounds + np.arange(len(words.bounds))


def _lower_case_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    return extract_byte_ngrams(pc.ascii_lower(texts), depth)


def _compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the code length, in ``bits``, of each n-gram's last byte.

    The first pass weights the branches bottom-up in parallel and aggregates them into the top levels of the tree. The
    second pass uses those levels to mix each n-gram's estimates across all depths.
    """
    branch_key = shiftright("item", 8 * (depth - _BRANCH_DEPTH)).bitwiseAND(
        (1 << 8 * _BRANCH_DEPTH) - 1
    )
    context = col("item").bitwiseAND((1 << 8 * depth) - 1)
    branches = (
        materialize(counts).withColumn("branch", branch_key).repartition("branch")
    )
    branches = branches.sortWithinPartitions(context, "item")
    num_branch_levels = depth - _BRANCH_DEPTH + 1

    def iter_decisions(ngrams: pa.Table) -> Iterator[Decisions]:
        return (
            Decisions.of(
                ngrams["item"].to_numpy(), ngrams["count"].to_numpy(), depth, bit
            )
            for bit in range(8)
        )

    def weight_branches(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for ngrams in _rebatch_by_branch(chunks):
            for roots in (
                decision.levels(num_branch_levels)[-1]
                for decision in iter_decisions(ngrams)
            ):
                yield {
                    "key": parent_keys(roots.keys),
                    "zeros": roots.zeros,
                    "ones": roots.ones,
                    "below": roots.log_weighted,
                }

    parent_stats = map_partitions(
        branches, weight_branches, "key bigint, zeros bigint, ones bigint, below double"
    )
    parent_stats = parent_stats.groupBy("key").sum("zeros", "ones", "below").toArrow()
    parent_level = Level.weigh(*(column.to_numpy() for column in parent_stats.columns))
    top_levels = [parent_level, parent_level.parents()]

    def score_ngrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for ngrams in _rebatch_by_branch(chunks):
            probs = (
                decision.probabilities(decision.levels(num_branch_levels) + top_levels)
                for decision in iter_decisions(ngrams)
            )
            bits = -sum(map(np.log2, probs))
            yield {
                "item": ngrams["item"].to_numpy(),
                "uses": ngrams["uses"].to_numpy(),
                "bits": bits,
            }

    return materialize(
        map_partitions(branches, score_ngrams, "item bigint, uses bigint, bits double")
    )


def _rebatch_by_branch(
    chunks: Iterator[pa.RecordBatch], min_rows: int = 1 << 15
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``branch`` so that no branch is split across tables."""
    pending, num_rows = [], 0
    for chunk in chunks:
        branch_keys = chunk["branch"].to_numpy()
        if num_rows >= min_rows and (
            split_idx := np.searchsorted(branch_keys, branch_keys[-1])
        ):
            yield pa.Table.from_batches([*pending, chunk.slice(0, split_idx)])
            pending = []
            num_rows = 0
            chunk = chunk.slice(split_idx)
        pending.append(chunk)
        num_rows += chunk.num_rows
    if pending:
        yield pa.Table.from_batches(pending)
