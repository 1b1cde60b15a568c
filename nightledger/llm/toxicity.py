"""Score documents for toxicity with a convolutional classifier, and reject them using per-language thresholds."""

import zlib
from collections.abc import Sequence
from itertools import batched
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    min_by,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from nightledger.llm.batches import Columns, map_chunks
from nightledger.llm.text_cnn import TextNetwork, encode, train_network
from nightledger.operators.joins import salted_lookup_join
from nightledger.storage.scratch import materialize

DEFAULT_THRESHOLD = 0.5
# Thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 64
# Regularization penalty, in errors per unit of distance from the default, so a few labels barely move a threshold.
_MOVE_COST = 8
# Fraction of labels always held out from training, so some remain for calibration even when labels are scarce.
_HOLDOUT_FRACTION = 1 / 16
# Maximum number of files for the training sample, which stays small regardless of corpus size.
_SAMPLE_FILES = 16


def screen_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_chars: int = 16_000_000,
) -> DataFrame:
    """Score each full text, and mark it as rejected if the score is at or above its language's threshold.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, and ``labels`` has ``doc_id`` and ``toxic``. The network is trained
    on full texts sampled by a hash of their ids: per label, up to about ``max_rows`` texts totalling at most
    ``max_chars`` characters. Scores depend only on the text. Thresholds are calibrated on the remaining labelled rows.
    Each output row has ``doc_id``, ``lang``, ``score`` from 0 to 1, ``threshold`` and ``rejected``.

    Null text is scored as empty text, and a null language forms its own group. Labels other than 0 and 1 are ignored,
    and conflicting labels resolve to 1. Duplicate rows and rows with null ids are scored normally. Without labels
    nothing is rejected, and empty input produces empty output.
    """
    train_labels = _sample_per_label(
        _aggregate_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_rows,
    )
    scores = materialize(
        score_texts(
            docs,
            _train_on_sample(docs, train_labels, max_chars),
            keep=["doc_id", "lang"],
        )
    )
    thresholds = calibrate_thresholds(
        scores, labels.join(broadcast(train_labels), "doc_id", "left_anti")
    )
    joined = salted_lookup_join(
        scores, thresholds, ["lang"], spread_by=["doc_id"], nulls_match=True
    )
    return joined.fillna({"threshold": DEFAULT_THRESHOLD}).withColumn(
        "rejected", col("score") >= col("threshold")
    )


def score_texts(
    docs: DataFrame, network: TextNetwork, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the network's ``score`` for each row's ``text``."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(vars(network))

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "score": TextNetwork(**broadcast_weights.value).scores(
                encode(chunk["text"])
            )
        }

    return map_chunks(docs.select(*keep, "text"), score_chunk, "score double", keep)


def calibrate_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``threshold`` that minimizes the regularized error count for each ``lang`` with labelled rows."""
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = (
        scores.join(_aggregate_labels(labels), "doc_id")
        .groupBy("lang", score_bin.alias("step"), "toxic")
        .count()
    )
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    is_misclassified = (col("step") >= col("cut")) != (col("toxic") == 1)
    threshold = col("cut") / _THRESHOLD_STEPS
    cost = F.sum(
        when(is_misclassified, col("count")).otherwise(0)
    ) + _MOVE_COST * F.abs(threshold - DEFAULT_THRESHOLD)
    costs = candidates.groupBy("lang", "cut").agg(cost.alias("cost"))
    return costs.groupBy("lang").agg(
        min_by(threshold, struct("cost", "cut")).alias("threshold")
    )


def _sample_per_label(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to about ``max_rows`` rows per label, excluding the holdout. Adds the hash-based sample key ``lot``."""
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)
    clean_count, toxic_count = labels.agg(
        count_if(col("toxic") == 0), count_if(col("toxic") == 1)
    ).first()
    class_count = when(col("toxic") == 1, toxic_count).otherwise(clean_count)
    sample = labels.withColumn("lot", sample_key).filter(
        (sample_key * class_count < max_rows) & (sample_key < 1 - _HOLDOUT_FRACTION)
    )
    return materialize(sample.repartition(1))


def _train_on_sample(
    docs: DataFrame, train_labels: DataFrame, max_chars: int
) -> TextNetwork:
    """Train on the sampled texts, deduplicated per label to avoid overfitting to a frequently copied document."""
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(train_labels), "doc_id"
    )
    texts = materialize(
        texts.groupBy("toxic", "text")
        .agg(F.min("lot").alias("lot"))
        .coalesce(_SAMPLE_FILES)
    )
    char_counts, cutoffs = [0, 0], [1.0, 1.0]
    for sample_key, label, length in sorted(
        texts.select("lot", "toxic", F.length("text")).collect()
    ):
        char_counts[label] += length
        if char_counts[label] > max_chars:
            cutoffs[label] = min(cutoffs[label], sample_key)
    sample, examples = texts.filter(col("lot") < lit(cutoffs)[col("toxic")]), []
    # Stream the texts to the driver and keep only their encodings.
    for rows in batched(sample.toLocalIterator(prefetchPartitions=True), 64):
        encoded = encode(pa.array([row.text for row in rows]))
        examples += (
            (row.lot, zlib.crc32(row.text.encode()), row.toxic, text)
            for row, text in zip(rows, encoded)
        )
    examples.sort(key=itemgetter(0, 1, 2))
    return train_network(
        [text for *_, text in examples],
        np.array([label for *_, label, _ in examples], int),
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
