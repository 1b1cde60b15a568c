"""Language identification with error-correcting output codes.

Each language is assigned a codeword. For each bit, a logistic classifier over hashed byte n-grams separates the
languages with that bit set from the rest. The predicted language is the one whose codeword minimizes the loss under
the classifiers' margins, with each bit weighted by its classifier's reliability for that language.

See Dietterich and Bakiri, "Solving Multiclass Learning Problems via Error-Correcting Output Codes" (1995), and
Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes" (2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from nightledger.llm.arrays import sliding_uint64, run_sums, sigmoid, to_bucket
from nightledger.llm.batches import CHUNK_BYTES, Columns, map_chunks
from nightledger.llm.words import to_utf8_buffer
from nightledger.operators.joins import salted_lookup_join
from nightledger.storage.scratch import materialize_with_metrics

UNDETERMINED = "und"

_NGRAM_BYTES = (2, 3, 5)
_BUCKET_BITS = 17
_LETTER_PATTERN = r"\p{L}"
# Train on a mix of passage lengths so the model also handles short texts.
_PASSAGE_CHARACTERS = (256, 96, 32)
_STEPS = 1500
_BATCH_PASSAGES = 32
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted language identification model.

    All arrays have one column per bit. ``weights`` has one row per n-gram bucket; the others have one per language.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return per-language probabilities as the softmax of each codeword's negative weighted logistic loss."""
        losses = np.logaddexp(0, -margins) @ (self.reliability * (self.codewords > 0)).T
        losses += np.logaddexp(0, margins) @ (self.reliability * (self.codewords < 0)).T
        scores = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return scores / scores.sum(axis=1, keepdims=True)


def make_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to five, else the best of many random codes."""
    if num_languages <= 5:
        splits = np.arange(1, max(2 ** (num_languages - 1), 2))
        return 1 - 2 * (splits >> np.arange(num_languages)[:, None] & 1)
    rng = np.random.default_rng(0)
    codes = (
        rng.choice([-1, 1], (num_languages, math.ceil(10 * math.log2(num_languages))))
        for _ in range(200)
    )
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def fit_language_classifier(
    docs: DataFrame, most_passages: int = 40_000
) -> LanguageClassifier:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Trains on at most ``most_passages`` passages of up to 256 characters. Passages are sampled evenly across languages
    and text positions, using a content hash so that reruns are deterministic. If there are no usable rows, the
    classifier only predicts ``und``.
    """
    sample = _sample_passages(docs, most_passages)
    languages, labels = np.unique(
        sample["lang"].to_pylist() or [UNDETERMINED], return_inverse=True
    )
    codewords = make_codewords(len(languages))
    weights = np.zeros((1 << _BUCKET_BITS, codewords.shape[1]), np.float32)
    num_correct = np.ones(codewords.shape)
    if len(languages) > 1:
        num_correct += _train(
            weights, sample["passage"].combine_chunks(), labels, codewords
        )
    return LanguageClassifier(
        languages.tolist(),
        codewords,
        weights,
        num_correct / num_correct.mean(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, classifier: LanguageClassifier, min_score_gap: float = 0.5
) -> DataFrame:
    """Predict each document's language using only its full text.

    Expects ``doc_id`` and ``text``. Returns one row per input row with ``doc_id``, ``lang_pred``, a ``score`` from 0
    to 1, and ``ambiguous``, which is true if the top two scores differ by less than ``min_score_gap``. Ties go to the
    first language in code point order.

    Texts that are null or contain no letters are labeled ``und`` with score 0 and flagged as ambiguous. Rows are scored
    independently, including duplicates and rows with null ids. Empty input produces empty output.
    """

    def predict_chunk(chunk: pa.RecordBatch) -> Columns:
        has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)
        probs = (
            classifier.decode(_compute_margins(classifier.weights, chunk["text"]))
            * has_letter[:, None]
        )
        second_best, best = np.sort(np.pad(probs, [(0, 0), (1, 0)]))[:, -2:].T
        predictions = np.where(
            has_letter,
            np.array(classifier.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        return {
            "lang_pred": predictions,
            "score": best,
            "ambiguous": best - second_best < min_score_gap,
        }

    texts = docs.select(
        "doc_id",
        "text",
        col("text").rlike(_LETTER_PATTERN).eqNullSafe(True).alias("has_letter"),
    )
    return map_chunks(
        texts,
        predict_chunk,
        "lang_pred string, score double, ambiguous boolean",
        keep=["doc_id"],
    )


def _sample_passages(docs: DataFrame, most_passages: int) -> pa.Table:
    valid_df = docs.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(_LETTER_PATTERN)
    )
    lang_counts, metrics = materialize_with_metrics(
        valid_df.groupBy("lang").agg(count("*").alias("texts"))
    )
    text_hash, length = col("lot"), F.length("text")
    # Each text's passage quota is stochastically rounded using its hash, then capped for short texts.
    quota = most_passages / max(metrics["rows"], 1) / col("texts") + pmod(
        text_hash, lit(1 << 40)
    ) / (1 << 40)
    sampled_df = salted_lookup_join(
        valid_df.withColumn("lot", xxhash64("text")),
        lang_counts,
        ["lang"],
        spread_by=["lot"],
    )
    sampled_df = sampled_df.withColumn("share", floor(quota)).filter(col("share") > 0)
    passage_indices = sequence(
        lit(0), least("share", ceil(length / _PASSAGE_CHARACTERS[-1])) - 1
    )
    sampled_df = sampled_df.withColumn("turn", explode(passage_indices)).withColumn(
        "lot", xxhash64("lot", "turn")
    )

    size = get(
        lit(list(_PASSAGE_CHARACTERS)),
        pmod(F.hash("lot"), lit(len(_PASSAGE_CHARACTERS))),
    )
    start = pmod("lot", greatest(length - size + 1, lit(1))).cast("int") + 1
    passages = sampled_df.select(
        "lot", "lang", substring("text", start, size).alias("passage")
    )
    return passages.orderBy("lot", "lang").limit(most_passages).toArrow()


def _iter_ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all n-grams in bounded-size chunks, each with its per-text offsets."""
    buffer, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    # Pad each text with spaces so that no n-gram spans two texts.
    padding = max(_NGRAM_BYTES) - 1
    windows = sliding_uint64(np.insert(buffer, np.repeat(offsets, padding), ord(" ")))
    offsets = offsets + padding * np.arange(len(offsets))
    for start in range(0, offsets[-1], CHUNK_BYTES):
        chunk = np.array(windows[start : min(start + CHUNK_BYTES, offsets[-1])])
        for size in _NGRAM_BYTES:
            ngrams = chunk & np.uint64((1 << 8 * size) - 1) | np.uint64(size << 56)
            yield to_bucket(ngrams, _BUCKET_BITS), np.clip(
                offsets - start, 0, len(chunk)
            )


def _length_scale_factors(texts: pa.Array) -> np.ndarray:
    """Return 1 / sqrt(byte length + 1) for each text.

    This lets confidence grow with text length, but more slowly than if n-grams were independent.
    """
    return (pc.binary_length(texts).fill_null(0).to_numpy()[:, None] + 1) ** -0.5


def _compute_margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    sums = (
        run_sums(weights.take(buckets, axis=0), offsets).astype(float)
        for buckets, offsets in _iter_ngram_buckets(texts)
    )
    return sum(sums) * _length_scale_factors(texts)


def _train(
    weights: np.ndarray, passages: pa.Array, labels: np.ndarray, codewords: np.ndarray
) -> np.ndarray:
    """Fit ``weights`` in place with AdaGrad. Return the number of correct training predictions per language and bit."""
    grad_sq_sum = np.full(weights.shape, 1e-2, np.float32)
    num_correct = np.zeros(codewords.shape)
    for batch in np.random.default_rng(0).integers(
        len(labels), size=(_STEPS, _BATCH_PASSAGES)
    ):
        texts = passages.take(batch)
        targets = codewords[labels[batch]]
        signed_margins = targets * _compute_margins(weights, texts)
        np.add.at(num_correct, labels[batch], signed_margins > 0)
        scaled_residuals = (
            targets * sigmoid(-signed_margins) * _length_scale_factors(texts)
        )
        for buckets, offsets in _iter_ngram_buckets(texts):
            active_buckets, bucket_idx = np.unique(buckets, return_inverse=True)
            text_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
            counts = np.bincount(
                bucket_idx * len(batch) + text_idx,
                minlength=len(active_buckets) * len(batch),
            )
            gradient = counts.reshape(-1, len(batch)) @ scaled_residuals
            grad_sq_sum[active_buckets] += gradient**2
            weights[active_buckets] += (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[active_buckets])
            )
    return num_correct
