"""Partition a graph into many connected territories that each reach a minimum weight.

Maximising their number is NP-hard, so territories are grown greedily to limit excess weight. Each starts at the
boundary of the unassigned nodes, which isolates few of them, and ends with the node that overshoots least.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.operators.batches import map_rows
from geocensus.operators.graphs import connected_components, relabel
from geocensus.operators.grouping import null_safe_join
from geocensus.operators.ordering import ordered_scan
from geocensus.session import get_shuffle_partitions
from geocensus.storage import materialize, materialize_all, store

NODES_PER_SLICE = 4_000

# Stop searching for a better final node once the overshoot is within this fraction of the minimum weight.
_FIT_TOLERANCE = 0.05


def divide_into_territories(
    nodes: DataFrame,
    edges: DataFrame,
    least_weight: int,
    nodes_per_slice: int = NODES_PER_SLICE,
) -> DataFrame:
    """Return each `node` with its `territory` (the lowest node id in it) and that territory's `n_nodes` and `weight`.

    `nodes` has `node`, a non-negative `weight`, and a sort key `place` that keeps neighbours close together.
    `edges` (`id_a`, `id_b`) to unknown nodes are ignored. Only a territory without neighbours can stay below
    `least_weight`. The result does not depend on row order.

    Tasks grow territories within slices of the nodes. Underweight parts are contracted into single nodes and
    retried with those of adjacent slices. Any that remain are merged into a neighbouring territory.
    """
    nodes, edges = materialize_all(
        nodes.select("node", "weight", "place"), edges.select("id_a", "id_b")
    )
    members = nodes.withColumn("part", F.col("node"))
    unassigned = nodes
    prev_n_unassigned = None
    part_edges = _find_adjacent_parts(edges, members)
    while (n_unassigned := unassigned.count()) not in (0, prev_n_unassigned):
        members = store(
            relabel(
                members,
                "part",
                _grow_territories_by_slice(
                    unassigned, part_edges, least_weight, nodes_per_slice
                ),
            )
        )
        parts = _aggregate_parts(members)
        underweight_members = members.join(
            parts.filter(F.col("weight") < least_weight), "part", "left_semi"
        )
        part_edges = store(_find_adjacent_parts(edges, underweight_members))
        mergeable_parts = parts.join(
            part_edges.selectExpr("id_a AS part"), "part", "left_semi"
        )
        unassigned = materialize(mergeable_parts.withColumnRenamed("part", "node"))
        prev_n_unassigned = n_unassigned
    if n_unassigned:
        members = store(relabel(members, "part", connected_components(part_edges)))

    parts = _aggregate_parts(members).select("part", "lowest", "weight")
    merge_targets = (
        _find_adjacent_parts(edges, members)
        .join(
            parts.filter(F.col("weight") < least_weight).selectExpr("part AS id_a"),
            "id_a",
        )
        .join(parts.withColumnRenamed("part", "id_b"), "id_b")
        .groupBy("id_a")
        .agg(F.min_by("id_b", F.struct("weight", "lowest")))
    )
    members = materialize(relabel(members, "part", merge_targets))
    territories = null_safe_join(
        members.select("node", "part"), _aggregate_parts(members), ["part"]
    )
    return territories.selectExpr("node", "lowest AS territory", "n_nodes", "weight")


def _aggregate_parts(members: DataFrame) -> DataFrame:
    aggregates = [
        "min(node) AS lowest",
        "count(*) AS n_nodes",
        "sum(weight) AS weight",
        "min(place) AS place",
    ]
    return members.groupBy("part").agg(*map(F.expr, aggregates))


def _find_adjacent_parts(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return the pairs of different parts connected by an edge between these members, in both directions."""
    for endpoint in ("id_a", "id_b"):
        edges = edges.join(
            members.select("node", "part").toDF(endpoint, f"part_{endpoint}"), endpoint
        )
    both_directions = (
        "stack(2, part_id_a, part_id_b, part_id_b, part_id_a) AS (id_a, id_b)"
    )
    return edges.filter("part_id_a != part_id_b").selectExpr(both_directions).distinct()


def _grow_territories_by_slice(
    nodes: DataFrame, edges: DataFrame, least_weight: int, nodes_per_slice: int
) -> DataFrame:
    """Label each `node` with the lowest node of its territory, or of its underweight component within its slice."""
    ranked = ordered_scan(nodes, [], ["place", "node"], {"before": "1L"})
    sliced = ranked.join(edges.toDF("node", "neighbour"), "node", "left").selectExpr(
        f"before DIV {nodes_per_slice} AS slice",
        "before",
        "node",
        "weight",
        "neighbour",
    )
    sorted_slices = sliced.repartition(
        get_shuffle_partitions(nodes), "slice"
    ).sortWithinPartitions("before")
    id_type = nodes.schema["node"].dataType.simpleString()
    return map_rows(
        sorted_slices,
        partial(_divide_slices, least_weight),
        f"node {id_type}, part {id_type}",
    )


def _divide_slices(least_weight: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, slice_rows in groupby(rows, key=itemgetter(0)):
        ranks, weights, neighbours_by_rank = {}, {}, defaultdict(list)
        for _, rank, node, weights[rank], neighbour in slice_rows:
            ranks[node] = rank
            neighbours_by_rank[rank].append(neighbour)
        node_by_rank = {rank: node for node, rank in ranks.items()}
        adjacency = {
            rank: {ranks[node] for node in nodes if node in ranks}
            for rank, nodes in neighbours_by_rank.items()
        }

        def get_seed_priority(rank: int) -> tuple:
            return weights[rank] < least_weight, len(adjacency[rank]), rank

        seed_heap = sorted(map(get_seed_priority, adjacency))
        while adjacency:
            if (seed := heapq.heappop(seed_heap)[-1]) in adjacency:
                territory = _grow_territory(seed, adjacency, weights, least_weight)
                lowest_node = min(map(node_by_rank.get, territory))
                for rank in territory:
                    yield node_by_rank[rank], lowest_node
                    for neighbour in adjacency.pop(rank):
                        adjacency[neighbour].discard(rank)
                        heapq.heappush(seed_heap, get_seed_priority(neighbour))


def _grow_territory(
    seed: int, adjacency: dict[int, set], weights: dict[int, int], least_weight: int
) -> list[int]:
    """Return a connected set around `seed` that reaches `least_weight`, or all reachable nodes if there is none."""
    territory, frontier, deficit, best = {}, {seed}, least_weight, None
    while True:
        if final_candidates := [
            (weights[node] - deficit, len(territory), node)
            for node in frontier
            if weights[node] >= deficit
        ]:
            best = min(final_candidates + [best] if best else final_candidates)
        below_deficit = [node for node in frontier if weights[node] < deficit]
        if not below_deficit or (best and best[0] <= _FIT_TOLERANCE * least_weight):
            return [*list(territory)[: best[1]], best[2]] if best else list(territory)
        # Prefer the node with the fewest neighbours outside the territory to keep the remaining graph connected.
        node = min(
            below_deficit,
            key=lambda n: (
                sum(neighbour not in territory for neighbour in adjacency[n]),
                -weights[n],
                n,
            ),
        )
        territory[node] = None
        deficit -= weights[node]
        frontier = {n for n in frontier | adjacency[node] if n not in territory}
