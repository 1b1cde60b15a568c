"""License detection that runs each template's automaton wherever one of its leading bigrams occurs."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from nightledger.llm.arrays import GOLDEN_RATIO_64
from nightledger.llm.batches import Columns, map_chunks
from nightledger.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from nightledger.llm.templates import compile_template
from nightledger.llm.words import TokenizedTexts, split_words

_MATCH_SCHEMA = "struct<template: string, label: string, evidence: double, start: bigint, end: bigint>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Find every span of text that matches all the required wording of a license template.

    Expects ``doc_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters. For each input
    row, returns ``doc_id``, ``n_words``, ``matches`` in text order (``template``, ``label``, ``evidence``, and zero-based
    word offsets ``start`` and exclusive ``end``), their sorted distinct ``labels``, and ``score``, the maximum
    evidence. Matches may overlap.

    Null or empty text yields no words, no matches and a score of 0. Long texts are not truncated. Rows are processed
    independently, including duplicates and rows with a null id. Empty input returns an empty DataFrame.
    """
    scanned = map_chunks(
        docs.select("doc_id", "text"),
        _LicenseScanner(templates),
        f"n_words bigint, matches array<{_MATCH_SCHEMA}>",
        keep=["doc_id"],
    )
    score = coalesce(array_max("matches.evidence"), lit(0.0))
    return scanned.withColumns(
        {"labels": distinct_labels(col("matches")), "score": score}
    )


def distinct_labels(matches: Column) -> Column:
    return sort_array(array_distinct(matches["label"]))


def _bigram_hashes(words: TokenizedTexts) -> np.ndarray:
    hashes = words.hashes()
    return hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:]


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate]):
        templates_by_bigram = defaultdict(list)
        for template in templates:
            automaton = compile_template(template.markup)
            for bigram in automaton.openings():
                templates_by_bigram[
                    _bigram_hashes(split_words(pa.array(bigram)))[0]
                ].append((template, automaton))
        self._openings = pd.Index(list(templates_by_bigram), dtype=np.uint64)
        self._opened = list(templates_by_bigram.values())

    def __call__(self, chunk: pa.RecordBatch) -> Columns:
        words = split_words(pc.ascii_lower(chunk["text"]))
        bigram_indices = self._openings.get_indexer(_bigram_hashes(words))
        starts = np.flatnonzero(bigram_indices >= 0)
        matches = [[] for _ in range(chunk.num_rows)]
        for start, row in zip(
            starts, np.searchsorted(words.bounds, starts, "right") - 1
        ):
            position = start - words.bounds[row]
            for template, automaton in self._opened[bigram_indices[start]]:
                if length := automaton.longest_match(
                    map(words.spelling, range(start, words.bounds[row + 1]))
                ):
                    matches[row].append(
                        (
                            template.name,
                            template.label,
                            template.evidence,
                            position,
                            position + length,
                        )
                    )
        return {"n_words": words.counts, "matches": matches}
