"""Near-duplicate clustering using ProbMinHash signatures, LSH banding and exact verification.

No step expands a bucket into one row per pair:

1. Deduplicate documents with identical shingle sets.
2. Filter out documents that collide in too few buckets to have a near duplicate, however common their passages are.
3. Verify each remaining document against a single leader. This links near-duplicate groups of any size with one
   comparison per member.
4. Split buckets that still contain multiple clusters into tiles of bounded size. Within each tile, compare signatures
   across clusters and verify the candidate pairs, recovering any edges that step 3 missed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    mode,
    nullif,
    pmod,
    sequence,
    size,
    substring,
    when,
    xxhash64,
)

from nightledger.llm.arrays import GOLDEN_RATIO_64
from nightledger.llm.batches import Columns, map_chunks, map_groups
from nightledger.llm.probminhash import (
    WeightedSet,
    probability_jaccard,
    build_shingles,
    compute_signatures,
)
from nightledger.operators.components import connected_components
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.selection import Selection
from nightledger.storage.scratch import materialize

_TILE_KEY = ["bucket", "left_block", "right_block"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Signatures have ``bands`` times ``band_bytes`` bytes. Each of the two candidate filters (shared bands and matching
    bytes) has a false negative rate below ``miss_rate`` for pairs exactly at the threshold, and far lower for more
    similar pairs. A tile compares two blocks of about ``block_rows`` documents.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    band_bytes: int = 5
    miss_rate: float = 2e-5
    block_rows: int = 512

    def least_bands(self) -> int:
        return max(
            self._least_successes(self.bands, self.threshold**self.band_bytes), 1
        )

    def least_bytes(self) -> int:
        return self._least_successes(self.bands * self.band_bytes, self.threshold)

    def _least_successes(self, trials: int, probability: float) -> int:
        pmf = (
            math.comb(trials, n) * probability**n * (1 - probability) ** (trials - n)
            for n in range(trials + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def holds(self, left: WeightedSet, right: WeightedSet) -> bool:
        return probability_jaccard(left, right) >= self.threshold - 1e-12


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into the connected components of the pairs that meet the similarity threshold.

    Similarity is the probability Jaccard index of weighted word shingles, ignoring case and punctuation. Expects
    ``doc_id`` and ``text``. For each input row, returns ``doc_id``, ``class_id`` (the lowest id in the cluster) and
    ``kept``, which is true for the document with that id.

    Null and empty texts form one cluster, texts shorter than a shingle match only equal texts, and long texts are not
    truncated. Rows with the same id are treated as one document that can match on any of its texts. Rows with a null id
    are never compared, get a null ``class_id`` and are kept. Empty input returns an empty DataFrame.
    """
    texts = docs.select("doc_id", "text").filter(isnotnull("doc_id"))
    sketch_fn = partial(_compute_sketches, likeness=likeness)
    sketches = materialize(
        map_chunks(texts, sketch_fn, "digest bigint, signature binary", keep=["doc_id"])
    )
    distinct_sketches, exact_edges = _deduplicate_sketches(sketches)

    candidates = Selection.of(_find_candidates(distinct_sketches, likeness), "doc_id")
    candidate_texts = materialize(
        candidates.fetch(texts).select("doc_id", "leader", "text")
    )
    clusters = _assign_duplicate_classes(
        exact_edges.union(_links_to_leaders(candidate_texts, likeness))
    )

    members = distinct_sketches.join(
        candidates.rows.select("doc_id", "bands"), "doc_id"
    ).join(clusters, "doc_id", "left")
    members = materialize(members.withColumn("class", coalesce("class", "doc_id")))
    merges = _assign_duplicate_classes(
        _links_across_classes(members, candidate_texts.drop("leader"), likeness)
    ).toDF("class", "merged")

    assignments = (
        docs.select("doc_id")
        .join(clusters, "doc_id", "left")
        .withColumn("class", coalesce("class", "doc_id"))
    )
    assignments = salted_lookup_join(
        assignments,
        merges,
        ["class"],
        ["doc_id"],
        counts=clusters.groupBy("class").count(),
    )
    cluster_id = coalesce("merged", "class")
    return assignments.select(
        "doc_id",
        cluster_id.alias("class_id"),
        cluster_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _assign_duplicate_classes(edges: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to ``class``, the lowest id in its connected component. Component roots are omitted."""
    return connected_components(edges, *edges.columns).toDF("doc_id", "class")


def _compute_sketches(chunk: pa.RecordBatch, likeness: SimilarityConfig) -> Columns:
    shingles = build_shingles(chunk["text"], likeness.shingle_words)
    signatures = compute_signatures(shingles, likeness.bands * likeness.band_bytes)
    return {
        "digest": shingles.digests(),
        "signature": [signature.tobytes() for signature in signatures],
    }


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative document per distinct shingle set, and the edges linking its duplicates to it."""
    groups = sketches.groupBy("digest", "signature").agg(
        F.min("doc_id").alias("first"), count("*").alias("rows")
    )
    groups = materialize(groups)
    join_keys = ["digest", xxhash64("signature").alias("check")]
    duplicate_groups = groups.filter(col("rows") > 1).select(*join_keys, "first")
    edges = salted_lookup_join(
        sketches.select("doc_id", *join_keys),
        duplicate_groups,
        ["digest", "check"],
        ["doc_id"],
        "inner",
    )
    return groups.select(col("first").alias("doc_id"), "signature"), edges.select(
        "doc_id", "first"
    )


def _assign_lsh_buckets(
    rows: DataFrame, bands: Column, likeness: SimilarityConfig
) -> DataFrame:
    band_value = substring(
        "signature", col("band") * likeness.band_bytes + 1, likeness.band_bytes
    )
    return rows.withColumn("band", explode(bands)).withColumn(
        "bucket", xxhash64("band", band_value)
    )


def _find_candidates(sketches: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return documents that collide in enough ``bands``. ``leader`` is the other id most often lowest in their buckets."""
    entries = _assign_lsh_buckets(
        sketches, sequence(lit(0), lit(likeness.bands - 1)), likeness
    ).drop("signature")
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), count("*").alias("rows")
    )
    shared_buckets = Selection.of(
        buckets.filter(col("rows") > 1).drop("rows"), "bucket"
    )
    collisions = salted_lookup_join(
        materialize(shared_buckets.sieve(entries)),
        shared_buckets.rows,
        ["bucket"],
        ["doc_id"],
        "inner",
    )
    leader = mode(nullif("head", "doc_id"), deterministic=True)
    by_document = collisions.groupBy("doc_id").agg(
        collect_set("band").alias("bands"), leader.alias("leader")
    )
    return by_document.filter(size("bands") >= likeness.least_bands())


def _links_to_leaders(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def verify_pairs(chunk: pa.RecordBatch) -> Columns:
        doc_shingles, leader_shingles = (
            build_shingles(chunk[column], likeness.shingle_words)
            for column in ("text", "leader_text")
        )
        return {
            "alike": [
                likeness.holds(doc_shingles[row], leader_shingles[row])
                for row in range(chunk.num_rows)
            ]
        }

    leaders = candidates.select(
        col("doc_id").alias("leader"), col("text").alias("leader_text")
    )
    followers = candidates.filter(isnotnull("leader"))
    leaders = Selection.of(followers.select("leader"), "leader").sieve(leaders)
    pairs = salted_lookup_join(followers, leaders, ["leader"], ["doc_id"], "inner")
    return (
        map_chunks(pairs, verify_pairs, "alike boolean", keep=["doc_id", "leader"])
        .filter("alike")
        .drop("alike")
    )


def _links_across_classes(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges between clusters that have a near-duplicate pair in any bucket."""
    entries = _assign_lsh_buckets(members, col("bands"), likeness).drop("bands")
    screen_fn = partial(
        _screen_tile, likeness=likeness, least_bytes=likeness.least_bytes()
    )
    schema = "bucket bigint, left_block bigint, right_block bigint, doc_id bigint, class bigint, partners array<bigint>"
    candidates = Selection.of(
        map_groups(
            _build_tiles(entries, likeness.block_rows), _TILE_KEY, screen_fn, schema
        ),
        "doc_id",
    )
    with_texts = salted_lookup_join(
        candidates.rows, candidates.sieve(texts), ["doc_id"], _TILE_KEY, "inner"
    )
    return map_groups(
        with_texts,
        _TILE_KEY,
        partial(_verify_tile, likeness=likeness),
        "one bigint, other bigint",
    )


def _build_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each multi-cluster bucket into blocks, and replicate each block to its tiles (pairs of blocks).

    The bucket's largest cluster gets dedicated blocks, numbered last, which need not be compared with each other.
    """
    cluster_sizes = entries.groupBy("bucket", "class").count()
    buckets = cluster_sizes.groupBy("bucket").agg(
        max_by("class", "count").alias("largest"),
        ceil(F.max("count") / block_rows).alias("large_blocks"),
        ceil((F.sum("count") - F.max("count")) / block_rows).alias("mixed_blocks"),
    )
    mixed_blocks = col("mixed_blocks")
    large_blocks = col("large_blocks")
    mixed_buckets = Selection.of(buckets.filter(mixed_blocks > 0), "bucket")
    entries = salted_lookup_join(
        mixed_buckets.sieve(entries),
        mixed_buckets.rows,
        ["bucket"],
        ["doc_id"],
        "inner",
    )

    in_largest = col("class") == col("largest")
    doc_hash = xxhash64("doc_id")
    block = when(in_largest, mixed_blocks + pmod(doc_hash, large_blocks)).otherwise(
        pmod(doc_hash, mixed_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_largest, mixed_blocks).otherwise(mixed_blocks + large_blocks) - 1,
    )
    replicated = entries.withColumn("block", block).withColumn(
        "met", explode(paired_blocks)
    )
    tile_columns = least("block", "met").alias("left_block"), greatest(
        "block", "met"
    ).alias("right_block")
    return replicated.select(
        "bucket", *tile_columns, "block", "band", "doc_id", "class", "signature"
    )


def _screen_tile(
    rows: list[dict], likeness: SimilarityConfig, least_bytes: int
) -> Iterator[tuple]:
    """Yield the tile's documents that are in a candidate pair. Each pair is considered only in its first shared band."""
    tile_key = [rows[0][key] for key in _TILE_KEY]
    band = rows[0]["band"]
    rows.sort(key=lambda row: row["block"])
    signatures = np.frombuffer(
        b"".join(row["signature"] for row in rows), np.uint8
    ).reshape(len(rows), -1)
    doc_ids, cluster_ids = (
        np.array([row[column] for row in rows]) for column in ("doc_id", "class")
    )
    earlier_bands = signatures.reshape(len(rows), likeness.bands, -1)[:, :band]
    earlier_buckets = earlier_bands @ GOLDEN_RATIO_64 ** np.arange(
        likeness.band_bytes, dtype=np.uint64
    )
    # Skip pairs that share a cluster or an earlier bucket, since they are handled elsewhere.
    skip_keys = np.ascontiguousarray(
        np.vstack([cluster_ids, earlier_buckets.view(np.int64).T])
    )
    left_count = sum(row["block"] == row["left_block"] for row in rows)
    neighbors = {}
    is_candidate = np.zeros(len(rows), bool)
    for left in range(left_count):
        start = left + 1 if tile_key[1] == tile_key[2] else left_count
        if len(
            unchecked := start
            + np.flatnonzero(
                (skip_keys[:, start:] != skip_keys[:, left, None]).all(axis=0)
            )
        ):
            matches = unchecked[
                (signatures[unchecked] == signatures[left]).sum(axis=1, dtype=np.uint16)
                >= least_bytes
            ]
            neighbors[left] = doc_ids[matches]
            is_candidate[matches] = True
            is_candidate[left] |= len(matches) > 0
    for row in np.flatnonzero(is_candidate):
        yield *tile_key, doc_ids[row], cluster_ids[row], neighbors.get(row, doc_ids[:0])


def _verify_tile(rows: list[dict], likeness: SimilarityConfig) -> Iterator[tuple]:
    """Verify candidate pairs and yield cluster edges, using union-find to skip clusters that are already merged."""
    shingles_by_doc = defaultdict(list)
    shingles = build_shingles(
        pa.array([row["text"] for row in rows], pa.large_string()),
        likeness.shingle_words,
    )
    for index, row in enumerate(rows):
        shingles_by_doc[row["doc_id"]].append(shingles[index])
    cluster_by_doc = {row["doc_id"]: row["class"] for row in rows}
    parents = {}

    def find_root(doc_id: int) -> int:
        while cluster_by_doc[doc_id] in parents:
            cluster_by_doc[doc_id] = parents[cluster_by_doc[doc_id]]
        return cluster_by_doc[doc_id]

    for row in rows:
        for neighbor in row["partners"]:
            left = find_root(row["doc_id"])
            right = find_root(neighbor)
            if left != right and any(
                likeness.holds(*pair)
                for pair in product(
                    shingles_by_doc[row["doc_id"]], shingles_by_doc[neighbor]
                )
            ):
                parents[right] = left
                yield left, right
