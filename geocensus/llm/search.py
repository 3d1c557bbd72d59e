"""Exact top-k search by integer inner product, using a pivot table to prune candidates.

For every pivot p, |d(q, p) - d(x, p)| is a lower bound on the Euclidean distance d(q, x). The largest of these
gives an upper bound on the score, since q·x = (|q|² + |x|² - d(q, x)²) / 2. Candidates are scored
in descending order of upper bound until none can enter the top k (Micó, Oncina and Vidal, "A new version
of the nearest-neighbour approximating and eliminating search algorithm", 1994).

The same bounds prune whole blocks. Vectors with the same nearest pivots share a block, which is summarized
by bounding boxes of pivot distances. A query searches its home block first, then uses its k-th score as a
threshold and probes only blocks with a box that could reach it. These are found by descending a tree of blocks.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geocensus.llm.words import Ragged, ragged_indices
from geocensus.operators.grouping import broadcast_if_small
from geocensus.operators.ordering import ordered_scan
from geocensus.session import get_shuffle_partitions
from geocensus.storage import materialize, store

N_PIVOTS = 32
PIVOT_SAMPLE_SIZE = 2_048
VALUES_PER_BLOCK = 1 << 19

_N_NEAREST_PIVOTS = 6
_BOXES_PER_BLOCK = 32
_PARTS_PER_BLOCK = 32
_DISTANCE_STEPS = 32_000
_MAX_RUN_LENGTH = 2_048
_SCORE_LIMIT = 2.0**62
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_PROBES_SCHEMA = pa.schema({"vec_id": pa.int64(), "block": pa.int32()})


def quantize(embedding: Column, scale: int) -> Column:
    """Map each component to floor(scale * x). Return null if the vector or any component is null or not finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    ragged = Ragged.of_lists(vectors)
    matrix = np.zeros((len(vectors), width), ragged.values.dtype)
    matrix[ragged_indices(ragged.lengths)] = ragged.values
    return matrix


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each point (row) to each pivot (column)."""
    diffs = np.empty(points.shape)
    squared_distances = np.empty((len(pivots), len(points)))
    for pivot, out_row in zip(pivots, squared_distances):
        np.subtract(points, pivot, out=diffs)
        np.einsum("ij,ij->i", diffs, diffs, out=out_row)
    return np.sqrt(squared_distances.T).astype(np.float32)


def select_farthest_first_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by starting at the origin and repeatedly adding the sample point farthest from those chosen."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()].astype(np.float64))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.stack(pivots)


class VectorBlock(NamedTuple):
    """A block of integer vectors with their ids and `pivot_distances`."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray


def search_block(
    queries: VectorBlock,
    candidates: VectorBlock,
    k: int,
    min_scores: Sequence[int | None] = (),
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each query's top `k` ids and scores at or above its minimum score, and the number of candidates scored."""
    query_sq_norms, sq_norms = (
        np.square(block.vectors, dtype=np.float64).sum(axis=1)
        for block in (queries, candidates)
    )
    max_score = np.sqrt(query_sq_norms.max() * sq_norms.max())
    if max_score >= _SCORE_LIMIT:
        raise OverflowError(
            "Inner products of these vectors may not fit in 64 bits; use a smaller scale"
        )
    # Floats are faster, and exact as long as every sum is an integer within their precision.
    score_dtype = (
        np.float32
        if max_score < 2**24
        else np.float64 if max_score < 2**52 else np.int64
    )
    vectors = candidates.vectors.astype(score_dtype)
    # Quantize distances to 16 bits so the pivot table fits in the CPU cache. Bounds are relaxed by two steps to stay valid.
    step = (
        float(max(queries.distances.max(), candidates.distances.max(), 1))
        / _DISTANCE_STEPS
    )
    query_steps, pivot_table = (
        (block.distances / step).astype(np.int16) for block in (queries, candidates)
    )
    pivot_table = np.ascontiguousarray(pivot_table.T)
    diffs = np.empty_like(pivot_table)

    min_scores = min_scores or [None] * len(queries.ids)
    query_inputs = zip(
        queries.ids,
        queries.vectors.astype(score_dtype),
        query_sq_norms,
        query_steps,
        min_scores,
    )
    for query_id, query, query_sq_norm, query_distances, min_score in query_inputs:
        np.abs(np.subtract(pivot_table, query_distances[:, None], out=diffs), out=diffs)
        min_distances = step * np.maximum(diffs.max(axis=0) - 2, 0)
        upper_bounds = (
            (sq_norms + query_sq_norm) * (1 + 1e-9) - min_distances * min_distances
        ) / 2
        ids = np.empty(0, np.int64)
        scores = np.empty(0, score_dtype)
        n_scored = 0
        min_score, first_run_length = (
            (-np.inf, 2 * k)
            if min_score is None
            else (min_score, max(np.count_nonzero(upper_bounds >= min_score), 1))
        )
        for indices, upper_bound in _iter_runs_by_upper_bound(
            upper_bounds, first_run_length
        ):
            if upper_bound < min_score:
                break
            run_scores = vectors.take(indices, axis=0) @ query
            n_scored += len(indices)
            is_eligible = (run_scores >= min_score) & (
                candidates.ids[indices] != query_id
            )
            ids = np.append(ids, candidates.ids[indices[is_eligible]])
            scores = np.append(scores, run_scores[is_eligible])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            min_score = scores[-1] if len(scores) == k else min_score
        yield ids, scores.astype(np.int64), n_scored


def _iter_runs_by_upper_bound(
    upper_bounds: np.ndarray, first_run_length: int
) -> Iterator[tuple[np.ndarray, np.float64]]:
    """Yield growing runs of indices by descending upper bound, each with the maximum bound in it or any later run."""
    max_bound = upper_bounds.max()
    buckets = (max_bound - upper_bounds) * (255 / (max_bound - upper_bounds.min() + 1))
    order = np.argsort(buckets.astype(np.uint8), kind="stable")
    sorted_bounds, start = upper_bounds[order], 0
    while start < len(order):
        end = start + min(3 * start + first_run_length, _MAX_RUN_LENGTH)
        yield order[start:end], sorted_bounds[start:].max()
        start = end


def _search_tile(
    k: int, width: int, n_pivots: int, query_rows: pa.Table, candidate_rows: pa.Table
) -> pa.Table:
    if not query_rows.num_rows or not candidate_rows.num_rows:
        return _HITS_SCHEMA.empty_table()
    queries, candidates = (
        VectorBlock(
            rows["vec_id"].to_numpy(),
            _to_matrix(rows["vector"], width),
            _to_matrix(rows["distances"], n_pivots),
        )
        for rows in (query_rows, candidate_rows)
    )
    ids, scores, _ = zip(
        *search_block(queries, candidates, k, query_rows["floor"].to_pylist())
    )
    query_ids = np.repeat(queries.ids, list(map(len, ids)))
    return pa.table(
        [query_ids, np.concatenate(ids), np.concatenate(scores)], schema=_HITS_SCHEMA
    )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Drop nulls and deduplicate by id. Return the vectors, their count and their maximum dimension."""
    non_null = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    non_null = non_null.where(F.forall("vector", lambda x: x.isNotNull()))
    deduplicated = materialize(
        non_null.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    n_rows, width = deduplicated.agg(F.count("*"), F.max(F.size("vector"))).first()
    return deduplicated, n_rows, width or 1


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_pivots: int = N_PIVOTS,
    pivot_sample_size: int = PIVOT_SAMPLE_SIZE,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`. Pivots are selected from `pivot_sample_size`
    candidates and affect only performance. Each task searches one block of about `values_per_block` vector
    components, for at most about as many queries as the block has candidates. Pruning has little effect on
    uniformly distributed high-dimensional vectors.

    A query never matches its own id, and ties are broken by the smaller `vec_id`. If there are fewer than `k`
    candidates, all are returned. Rows with a null id, vector or component are dropped, and duplicate ids keep
    their greatest vector. Shorter vectors, including empty ones, are zero-padded. If either input is empty, so
    is the result. An error is raised if a score could overflow 64 bits. Other columns are ignored, regardless
    of their names.
    """
    queries, _, query_width = _prepare_vectors(queries)
    candidates, n_candidates, candidate_width = _prepare_vectors(candidates)
    width = max(query_width, candidate_width)
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(pivot_sample_size).toArrow()
    pivots = select_farthest_first_pivots(_to_matrix(sample["vector"], width), n_pivots)
    rows_per_box = max(
        values_per_block // width // _BOXES_PER_BLOCK, -(-2 * k // _BOXES_PER_BLOCK)
    )
    rows_per_block = rows_per_box * _BOXES_PER_BLOCK
    n_blocks = max(round(n_candidates / rows_per_block), 1)

    all_vectors = queries.withColumn("is_query", F.lit(True)).union(
        candidates.withColumn("is_query", F.lit(False))
    )
    partition_exprs = {
        "box": f"n_before DIV {rows_per_box}",
        "block": f"int(least(n_before DIV {rows_per_block}, {n_blocks - 1}))",
    }
    partitioned = materialize(
        _rank_by_nearest_pivots(all_vectors, pivots).withColumns(
            {name: F.expr(expr) for name, expr in partition_exprs.items()}
        )
    )
    search_cols = ("block", "box", "vec_id", "vector", "distances")
    queries, candidates = (
        partitioned.where(condition).select(*search_cols)
        for condition in ("is_query", "NOT is_query")
    )
    search = partial(
        _search_probed_blocks,
        candidates,
        rows_per_block,
        partial(_search_tile, k, width, len(pivots)),
        _HITS_SCHEMA,
    )

    hits = search(queries.withColumn("floor", F.lit(None).cast("long")))
    if n_blocks > 1:
        hits = materialize(hits)
        min_scores = (
            hits.groupBy("query_id")
            .agg(F.when(F.count("*") == k, F.min("score")))
            .toDF("vec_id", "floor")
        )
        queries = materialize(queries.join(min_scores, "vec_id", "left"))
        hits = hits.union(
            search(
                _route_queries_to_blocks(
                    queries, candidates, n_blocks, len(pivots), rows_per_block
                )
            )
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _rank_by_nearest_pivots(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the pivot `distances` and `n_before`, the number of preceding candidates when sorted by nearest pivots."""

    @F.arrow_udf("struct<distances: array<float>, nearest: array<int>>")
    def compute_pivot_index(vectors: pa.Array) -> pa.Array:
        distances = pivot_distances(_to_matrix(vectors, pivots.shape[1]), pivots)
        matrices = distances, np.argsort(distances, axis=1, kind="stable")[
            :, :_N_NEAREST_PIVOTS
        ].astype(np.int32)
        list_arrays = (
            Ragged.of_lengths(matrix.ravel(), np.full(*matrix.shape)).to_lists(
                matrix.dtype
            )
            for matrix in matrices
        )
        return pa.StructArray.from_arrays(list(list_arrays), ["distances", "nearest"])

    indexed = materialize(
        df.withColumn("index", compute_pivot_index("vector")).select(
            *df.columns, "index.*"
        )
    )
    indexed = indexed.withColumn("radius", F.array_min("distances"))
    return ordered_scan(
        indexed,
        [],
        ["nearest", "radius", "vec_id", "is_query"],
        {"n_before": "int(NOT is_query)"},
    )


def _merge_boxes(boxes: DataFrame, n_pivots: int) -> DataFrame:
    """Merge bounding boxes by `block` and `box`, taking the minimum `low` and maximum `high` for each pivot."""
    agg_funcs = {"low": F.min, "high": F.max}
    bounds = (
        F.array(*(agg_func(F.col(name)[i]) for i in range(n_pivots))).alias(name)
        for name, agg_func in agg_funcs.items()
    )
    return boxes.groupBy("block", "box").agg(*bounds)


def _route_queries_to_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    n_blocks: int,
    n_pivots: int,
    queries_per_tile: int,
) -> DataFrame:
    """Return one row per query and non-home `block` in which a candidate could score at least the query's `floor`.

    Consecutive blocks are merged into a parent with the same number of boxes, recursively up to a single root.
    Each query descends only into children that could reach its `floor`, and never reads the boxes of pruned subtrees.
    """
    point_boxes = candidates.selectExpr(
        "block", "box", "distances AS low", "distances AS high"
    )
    levels = [store(_merge_boxes(point_boxes, n_pivots))]
    while _PARTS_PER_BLOCK ** len(levels) < n_blocks:
        parent_ids = {
            name: F.expr(f"{name} DIV {_PARTS_PER_BLOCK}") for name in ("block", "box")
        }
        levels.append(store(_merge_boxes(levels[-1].withColumns(parent_ids), n_pivots)))

    queries = queries.withColumnRenamed("block", "home")
    probes = queries.withColumn(
        "block", F.expr(f"int(home DIV {_PARTS_PER_BLOCK ** len(levels)})")
    )
    for boxes in reversed(levels):
        child_boxes = boxes.selectExpr(
            f"int(block DIV {_PARTS_PER_BLOCK}) AS block",
            "int(block) AS part",
            "low",
            "high",
        )
        child_probes = _search_probed_blocks(
            child_boxes,
            queries_per_tile,
            partial(_find_candidate_subblocks, n_pivots),
            _PROBES_SCHEMA,
            probes.drop("vector"),
        )
        probes = queries.join(store(child_probes), "vec_id")
    return probes.where("block != home").drop("home")


def _find_candidate_subblocks(
    n_pivots: int, query_rows: pa.Table, boxes: pa.Table
) -> pa.Table:
    if not query_rows.num_rows:
        return _PROBES_SCHEMA.empty_table()
    subblock_ids, (low, high) = boxes["part"].to_numpy(), (
        _to_matrix(boxes[name], n_pivots) for name in ("low", "high")
    )
    min_scores = (
        query_rows["floor"].cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy()
    )
    query_inputs = zip(_to_matrix(query_rows["distances"], n_pivots), min_scores)
    matches = [
        np.unique(
            subblock_ids[
                _box_score_upper_bounds(query_distances, low, high) >= min_score
            ]
        )
        for query_distances, min_score in query_inputs
    ]
    query_ids = np.repeat(query_rows["vec_id"].to_numpy(), list(map(len, matches)))
    return pa.table([query_ids, np.concatenate(matches)], schema=_PROBES_SCHEMA)


def _box_score_upper_bounds(
    query_distances: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Compute each box's score upper bound. The first pivot is the origin, so the distance to it is the vector norm."""
    tolerance = 1e-6 * float(max(query_distances.max(), high.max()))
    min_distances = (
        np.maximum(low - query_distances, query_distances - high)
        .max(axis=1)
        .astype(np.float64)
        - tolerance
    ).clip(min=0)
    query_norm = float(query_distances[0]) + tolerance
    max_norms = high[:, 0].astype(np.float64) + tolerance
    return np.minimum(
        (query_norm**2 + max_norms**2 - min_distances**2) / 2, query_norm * max_norms
    )


def _search_probed_blocks(
    contents: DataFrame,
    queries_per_tile: int,
    search_tile: partial,
    schema: pa.Schema,
    visits: DataFrame,
) -> DataFrame:
    """Search each block's `contents` for its queries in `visits`. Hot blocks are replicated and their queries salted."""
    n_tiles = F.ceil(F.count("*") / queries_per_tile).cast("int").alias("n_tiles")
    tile_counts = broadcast_if_small(visits.groupBy("block").agg(n_tiles))

    def group_by_tile(df: DataFrame, tile_expr: str):
        tiled = df.join(tile_counts, "block").selectExpr(
            *df.columns, f"{tile_expr} AS tile"
        )
        # Tiles are compute-heavy relative to their byte size, so their partitions must not be coalesced by size.
        return (
            tiled.toDF(*tiled.columns)
            .repartition(get_shuffle_partitions(df), "block", "tile")
            .groupBy("block", "tile")
        )

    return (
        group_by_tile(visits, "int(pmod(xxhash64(vec_id), n_tiles))")
        .cogroup(group_by_tile(contents, "explode(sequence(0, n_tiles - 1))"))
        .applyInArrow(
            lambda left, right: search_tile(left, right), from_arrow_schema(schema)
        )
    )
