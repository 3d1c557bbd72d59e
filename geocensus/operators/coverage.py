"""Greedy maximum coverage: repeatedly select the site that covers the most uncovered weight."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocensus.operators.batches import map_rows
from geocensus.operators.graphs import MAX_EDGES_IN_MEMORY, connected_components
from geocensus.operators.grouping import null_safe_join
from geocensus.operators.ordering import ordered_scan
from geocensus.storage import materialize, store

_LINK_COLUMNS = ("site", "target", "weight", "n_served")


def select_sites(
    links: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each selected `site`, its marginal `gain`, and the total `n_served` of the targets it newly covers.

    `links` has one row per `site` and `target` it covers, both from the same id space, with the target's
    positive `weight` and its `n_served`. Ties go to the lowest site id, so the selection order is gain
    descending, then site ascending.

    Connected components are independent, so each one with at most `links_in_memory` links is solved in a
    single task. Larger ones are split into slices of that size. In each round, a slice makes every selection
    that no site outside it could pre-empt. Ids that sort by location need the fewest rounds.
    """
    links = materialize(links.select(*_LINK_COLUMNS))
    components = connected_components(
        links.selectExpr("site AS id_a", "target AS id_b")
    ).toDF("site", "area")
    labelled = links.join(components, "site")
    with_counts = materialize(
        null_safe_join(labelled, labelled.groupBy("area").count(), ["area"])
    )
    small = with_counts.filter(F.col("count") <= links_in_memory)
    selections = [
        _select_sites_by_partition(
            small.selectExpr(
                "area AS slice", *_LINK_COLUMNS, "0L AS rival_gain", "site AS rival"
            )
        )
    ]
    large = with_counts.filter(F.col("count") > links_in_memory).select(
        "area", *_LINK_COLUMNS
    )
    while not large.isEmpty():
        selections.append(
            store(_select_sites_by_partition(_partition_links(large, links_in_memory)))
        )
        covered = large.join(selections[-1], "site", "left_semi").select("target")
        large = store(large.join(covered, "target", "left_anti"))
    return reduce(DataFrame.union, selections)


def _partition_links(links: DataFrame, links_per_slice: int) -> DataFrame:
    """Add each site's `slice`, and the best site covering the target from another slice (`rival`, `rival_gain`)."""
    sites = links.groupBy("area", "site").agg(
        F.sum("weight").alias("gain"), F.count("*").alias("n_links")
    )
    sites = ordered_scan(sites, ["area"], ["site"], {"before": "n_links"}).selectExpr(
        "site",
        f"xxhash64(area, before DIV {links_per_slice}) AS slice",
        "struct(-gain AS loss, site) AS claim",
    )
    sliced = materialize(links.join(sites, "site"))
    # The window sees one row per target for each slice that covers it.
    by_priority = Window.partitionBy("target").orderBy("claim")
    best = F.first("claim").over(by_priority)
    runner_up = F.lead("claim").over(by_priority)
    best_per_slice = sliced.groupBy("target", "slice").agg(
        F.min("claim").alias("claim")
    )
    competitors = best_per_slice.select(
        "target",
        "slice",
        F.when(best == F.col("claim"), runner_up).otherwise(best).alias("other"),
    )
    return sliced.join(competitors, ["target", "slice"]).selectExpr(
        "slice",
        *_LINK_COLUMNS,
        "coalesce(-other.loss, 0) AS rival_gain",
        "coalesce(other.site, site) AS rival",
    )


def _select_sites_by_partition(links: DataFrame) -> DataFrame:
    schema = (
        f"site {links.schema['site'].dataType.simpleString()}, gain long, n_served long"
    )
    return map_rows(
        links.repartition("slice").sortWithinPartitions("slice"),
        _select_lazy_greedy,
        schema,
    )


def _select_lazy_greedy(links: Iterator[tuple]) -> Iterator[tuple]:
    """Run lazy greedy selection on each slice (Minoux, 1978).

    Gains never increase, so a site's gain is recomputed only when it reaches the top of the heap. A site is
    deferred if a higher-priority site is pending on one of its targets, and then blocks lower-priority sites in turn.
    """
    for _, slice_links in groupby(links, key=itemgetter(0)):
        targets_by_site, weights, counts, blockers = defaultdict(list), {}, {}, {}
        for (
            _,
            site,
            target,
            weights[target],
            counts[target],
            competitor_gain,
            competitor,
        ) in slice_links:
            targets_by_site[site].append(target)
            blockers[target] = -competitor_gain, competitor
        heap = sorted(
            (-sum(map(weights.get, targets)), site)
            for site, targets in targets_by_site.items()
        )
        while heap and weights:
            neg_cached_gain, site = priority = heapq.heappop(heap)
            uncovered = [
                target for target in targets_by_site[site] if target in weights
            ]
            if (gain := sum(map(weights.get, uncovered))) < -neg_cached_gain:
                if gain:
                    heapq.heappush(heap, (-gain, site))
            elif all(priority < blockers[target] for target in uncovered):
                yield site, sum(map(weights.pop, uncovered)), sum(
                    map(counts.get, uncovered)
                )
            else:
                blockers.update(
                    (target, min(priority, blockers[target])) for target in uncovered
                )
