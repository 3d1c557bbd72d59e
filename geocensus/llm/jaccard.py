"""Exact Jaccard similarity self-join on documents' word shingle sets.

The metric join in `voronoi` computes all distances and finds all links. Unrelated texts are at a distance of
nearly 1 from each other and from any pivot, so no distance window can separate them. The join therefore starts
from candidate regions instead of one global region: groups of documents that share signatures from
`compute_partition_signatures`, as every similar pair is guaranteed to.

Shingles are compared by 64-bit hash, which miscounts a pair of n shingles with probability below n² / 2⁶².
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from geocensus.llm.rows import select_kept_rows, row_key
from geocensus.llm.shingles import compute_partition_signatures, build_shingle_sets
from geocensus.llm.text import null_to_empty
from geocensus.llm.voronoi import SETS_PER_TASK, join_regions
from geocensus.llm.words import Ragged, rebatch_by_bytes
from geocensus.operators.graphs import connected_components
from geocensus.operators.grouping import broadcast_if_small, null_safe_join
from geocensus.storage import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

_ROW_KEY_FIELD = "row_key struct<doc_id: long, text_hash: long>"


class JaccardJoinResult(NamedTuple):
    """The result of `jaccard_join`."""

    membership: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    spanning: bool = False,
    sets_per_task: int = SETS_PER_TASK,
) -> JaccardJoinResult:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`, ignoring ASCII case.

    `membership` contains each row's `doc_id`, `n_shingles`, `row_key` and `set_id`; identical sets share an id.
    `links` contains every similar pair of set ids as `id_a` < `id_b` or, with `spanning`, only enough edges to
    preserve the connected components. Results are exact at any threshold, but slow below about 0.7.

    A text shorter than `shingle_words` is a single shingle. A null or wordless text gets its own set id and no
    links. Null ids are passed through, duplicate rows are preserved but compared only once, and empty input
    returns no rows. Other columns are ignored, regardless of name.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(row_key(), null_to_empty("text").alias("text"))
    profiles = materialize(
        _build_set_profiles(texts, shingle_words, exact_threshold).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    # Give each empty set a unique digest so that empty sets are not grouped together.
    digest = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(
        F.col("node").cast("string").cast("binary")
    )
    rows = profiles.select(
        "row_key.doc_id", "n_shingles", "row_key", "node", digest.alias("digest")
    )
    set_ids = rows.groupBy("digest").agg(F.min("node").alias("set_id"))
    membership = materialize(null_safe_join(rows, set_ids, ["digest"]).drop("digest"))
    duplicates = membership.filter("node != set_id")

    regions = _build_candidate_regions(
        profiles.join(
            broadcast_if_small(duplicates.select("node")), "node", "left_anti"
        )
    )
    candidate_keys = broadcast_if_small(
        regions.join(membership.select("node", "row_key"), "node")
    )
    candidate_texts = texts.join(candidate_keys, "row_key").drop("row_key")
    if not duplicates.join(candidate_keys, "row_key", "left_semi").isEmpty():
        # Duplicate rows all join to the same node. No pivot or block can separate them, so keep only one.
        candidate_texts = candidate_texts.distinct()
    members = _with_shingles(candidate_texts, shingle_words)
    return JaccardJoinResult(
        membership.drop("node"),
        join_regions(members, exact_threshold, spanning, sets_per_task),
    )


def _with_shingles(rows: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingles = build_shingle_sets(batch["text"], shingle_words).to_lists(
                np.int64
            )
            yield batch.select(["region", "node"]).append_column("shingles", shingles)

    return rows.mapInArrow(
        shingle_batches, "region long, node long, shingles array<long>"
    )


def _build_set_profiles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each set's size, digest and signatures, split into those `repeated` within its batch and `others`."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            signatures, set_idx, n_needed = compute_partition_signatures(
                sets, threshold
            )
            order = np.argsort(set_idx, kind="stable")
            signatures, set_idx = signatures[order], set_idx[order]
            _, inverse, counts = np.unique(
                signatures, return_inverse=True, return_counts=True
            )
            repeated, singletons = (
                Ragged.of_lengths(
                    signatures[mask],
                    np.bincount(set_idx[mask], minlength=batch.num_rows),
                )
                for mask in (counts[inverse] > 1, counts[inverse] == 1)
            )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_shingles": sets.lengths,
                    "digest": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in sets.rows()
                    ],
                    "n_needed": n_needed,
                    "repeated": repeated.to_lists(np.int64),
                    "others": singletons.to_lists(np.int64),
                }
            )

    profile_fields = "n_shingles long, digest binary, n_needed long, repeated array<long>, others array<long>"
    return texts.mapInArrow(profile_batches, f"{_ROW_KEY_FIELD}, {profile_fields}")


def _build_candidate_regions(profiles: DataFrame) -> DataFrame:
    """Return (`region`, `node`) rows such that any two similar sets share at least one region."""

    def explode_signatures(column: str) -> DataFrame:
        return profiles.select("node", F.explode(column).alias("signature"))

    # Frequent signatures mostly repeat within batches, so the window sees each at most once per batch, limiting skew.
    repeated = (
        explode_signatures("repeated")
        .withColumn("node", F.lit(None).cast("long"))
        .distinct()
    )
    with_counts = (
        explode_signatures("others")
        .union(repeated)
        .withColumn("n_uses", F.count("*").over(Window.partitionBy("signature")))
    )
    shared_signatures = materialize(
        with_counts.filter("n_uses > 1 AND node IS NOT NULL")
        .drop("n_uses")
        .union(explode_signatures("repeated"))
    )
    leaders = shared_signatures.groupBy("signature").agg(
        F.min("node").alias("leader"), F.count("*").alias("n_uses")
    )
    node_leaders = materialize(
        null_safe_join(shared_signatures, leaders.filter("n_uses > 1"), ["signature"])
        .groupBy("node")
        .agg(F.collect_set("leader").alias("leaders"), F.count("*").alias("n_shared"))
        .join(profiles.select("node", "n_needed"), "node")
        .filter("n_shared >= n_needed")
        .select(
            "node",
            F.array_min("leaders").alias("first_leader"),
            F.explode("leaders").alias("leader"),
        )
    )
    # Nodes with the same leader share a region. Merging leaders that share a node keeps most sets in a single region.
    regions = node_leaders.groupBy("leader").agg(
        F.min("first_leader").alias("region"), F.count("*").alias("n_sets")
    )
    return (
        null_safe_join(node_leaders, regions.filter("n_sets > 1"), ["leader"])
        .select("region", "node")
        .distinct()
    )


def find_near_duplicate_groups(docs: DataFrame, **join_options) -> DataFrame:
    """Group near-duplicate documents into the connected components of the `jaccard_join` links.

    Returns `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for each row. `component_id` is the smallest
    id in the row's component, and that document is `kept`. A null id is kept only if its component has no non-null id.
    """
    membership, links = jaccard_join(docs, spanning=True, **join_options)
    labels = connected_components(links).withColumnRenamed("node", "set_id")
    rows = materialize(
        membership.join(labels, "set_id", "left").withColumn(
            "label", F.coalesce("label", "set_id")
        )
    )
    canonical_key = F.min(F.struct(F.isnull("doc_id"), "row_key"))["row_key"].alias(
        "keeper"
    )
    return null_safe_join(
        rows, rows.groupBy("label").agg(canonical_key), ["label"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "row_key = keeper AS kept",
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, **join_options) -> DataFrame:
    """Keep one row of `docs`, with all its columns, per group from `find_near_duplicate_groups`."""
    return select_kept_rows(docs, find_near_duplicate_groups(docs, **join_options))
