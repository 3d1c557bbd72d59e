"""Connected components and breadth-first imputation on an undirected graph with edges (`id_a`, `id_b`).

Both algorithms work locally on chunks of bounded size and iterate only over the edges that cross chunks.
Ids that sort by location, such as administrative codes, keep those edges few; any ids give the same result.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.operators.batches import map_rows
from geocensus.operators.grouping import get_latest_records
from geocensus.operators.ordering import ordered_scan
from geocensus.storage import materialize, store

MAX_EDGES_IN_MEMORY = 200_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return one row (`node`, `label`) per node with an edge. Nodes share a label if and only if they are connected.

    Each pass contracts the components found within chunks of edges. Choosing representatives by a
    reseeded hash shrinks the graph by a constant factor per pass, even for a long chain (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Iteration stops after the
    pass whose edges fit in one chunk.
    """
    id_type = edges.schema["id_a"].dataType.simpleString()
    schema = f"node {id_type}, rank long, leader {id_type}"
    labels = None
    edges = materialize(edges.select("id_a", "id_b"))
    for seed in count(1):
        n_chunks = edges.count() // edges_in_memory + 1
        chunks = (
            edges.repartitionByRange(n_chunks, "id_a", "id_b")
            if n_chunks > 1
            else edges.coalesce(1)
        )
        ranked = chunks.selectExpr(
            f"xxhash64(id_a, {seed}) AS rank_a",
            "id_a",
            f"xxhash64(id_b, {seed}) AS rank_b",
            "id_b",
        )
        local_components = map_rows(
            ranked, partial(_find_local_components, edges_in_memory), schema
        )
        mapping = materialize(
            local_components.groupBy("node").agg(
                F.expr("min(struct(rank, leader)).leader AS label")
            )
        )
        labels = mapping if labels is None else store(relabel(labels, "label", mapping))
        if n_chunks == 1:
            return labels
        contracted = relabel(relabel(edges, "id_a", mapping), "id_b", mapping).filter(
            "id_a != id_b"
        )
        canonical = contracted.selectExpr(
            "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b"
        )
        edges = store(canonical.distinct())


def relabel(rows: DataFrame, column: str, step: DataFrame) -> DataFrame:
    """Remap `column` using the (old, new) lookup table `step`. Unmapped values are left unchanged."""
    joined = rows.join(step.toDF(column, "new_label"), column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *rows.columns
    )


def _find_local_components(chunk_size: int, edges: Iterator[tuple]) -> Iterator[tuple]:
    """Run union-find on each chunk of edges, yielding every node with the lowest (rank, id) in its component."""
    parent: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = parent[parent_node]
            node = parent[node]
        return node

    while True:
        for edge in islice(edges, chunk_size):
            low, high = sorted((find_root(edge[:2]), find_root(edge[2:])))
            parent[high] = low
        if not parent:
            return
        yield from ((node[1], *find_root(node)) for node in parent)
        parent.clear()


def fill_from_neighbours(
    nodes: DataFrame, edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Impute each null in `nodes` (`node`, `value`) as the mean of the neighbours one hop nearer to a known value.

    Returns `node`, `hops` to the nearest known value, and `value`; both are null if no known value
    is reachable. Edges to ids outside `nodes` are ignored.

    Each connected component of null nodes is solved once, independently. One with more than about
    `edges_in_memory` edges is split into slices, and a slice is recomputed only when a boundary node changes.
    """
    links = edges.selectExpr("stack(2, id_a, id_b, id_b, id_a) AS (node, source)")
    sources = nodes.selectExpr(
        "node AS source", "if(value IS NULL, NULL, 0) AS hops", "value"
    )
    links = materialize(
        links.join(nodes.filter("value IS NULL").select("node"), "node").join(
            sources, "source"
        )
    )
    components = connected_components(
        links.filter("hops IS NULL AND node < source").selectExpr(
            "node AS id_a", "source AS id_b"
        )
    )
    null_nodes = (
        links.groupBy("node")
        .count()
        .join(components, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    with_offsets = ordered_scan(null_nodes, ["label"], ["node"], {"before": "count"})
    node_slices = materialize(
        with_offsets.selectExpr(
            "node", f"xxhash64(label, before DIV {edges_in_memory}) AS slice"
        )
    )
    inbound = materialize(links.join(node_slices, "node"))
    cross_slice_links = inbound.join(
        node_slices.toDF("source", "home"), "source"
    ).filter("slice != home")
    boundary_nodes = materialize(cross_slice_links.select("slice", "source").distinct())
    schema = (
        f"node {nodes.schema['node'].dataType.simpleString()}, hops int, value double"
    )

    def fill_slices(slice_links: DataFrame) -> DataFrame:
        partitioned = slice_links.select(
            "slice", "node", "source", "hops", "value"
        ).repartition("slice")
        return materialize(
            map_rows(partitioned.sortWithinPartitions("slice"), _fill_locally, schema)
        )

    # Exchange boundary node states between slices until they converge.
    passes, sent_states = [fill_slices(inbound)], None
    while True:
        states = boundary_nodes.join(
            passes[-1].toDF("source", "told_hops", "told_value"), "source"
        )
        updates = (
            materialize(states)
            if sent_states is None
            else store(states.subtract(sent_states))
        )
        if updates.isEmpty():
            break
        sent_states = (
            updates
            if sent_states is None
            else store(
                sent_states.join(updates, "source", "left_anti").unionByName(updates)
            )
        )
        affected = inbound.join(updates, "slice", "left_semi").join(
            sent_states, ["slice", "source"], "left"
        )
        updated_links = affected.withColumns(
            {name: F.coalesce(name, f"told_{name}") for name in ("hops", "value")}
        )
        passes.append(fill_slices(updated_links))

    numbered = (
        df.withColumn("pass", F.lit(pass_no)) for pass_no, df in enumerate(passes)
    )
    filled = get_latest_records(
        reduce(DataFrame.union, numbered), ["node"], ["pass"]
    ).drop("pass")
    return nodes.join(filled.toDF("node", "hops", "filled"), "node", "left").selectExpr(
        "node", "if(value IS NULL, hops, 0) AS hops", "coalesce(value, filled) AS value"
    )


def _fill_locally(inbound: Iterator[tuple]) -> Iterator[tuple]:
    """Run a breadth-first search on each slice, starting from the sources whose state is known."""
    for _, links in groupby(inbound, key=itemgetter(0)):
        frontiers = defaultdict(lambda: defaultdict(list))
        adjacency, visited = defaultdict(list), set()
        for _, node, source, hops, value in links:
            if hops is None:
                adjacency[source].append(node)
            else:
                frontiers[hops + 1][node].append(value)
        while frontiers:
            hops = min(frontiers)
            for node, values in frontiers.pop(hops).items():
                if node not in visited:
                    visited.add(node)
                    mean = min(
                        max(math.fsum(values) / len(values), min(values)), max(values)
                    )
                    yield node, hops, mean
                    for neighbour in adjacency.pop(node, ()):
                        frontiers[hops + 1][neighbour].append(mean)
