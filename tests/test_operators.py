"""Tests for operators that handle groups of any size, checked against brute force on groups that span partitions."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, product
from statistics import mean

import pytest

from geocensus.levels import WARD
from geocensus.operators import graphs, linkage, ordering, pivots
from geocensus.operators.cleaning import with_normalized_keys
from geocensus.operators.coverage import select_sites
from geocensus.operators.ordering import dense_ordinals, ordered_scan
from geocensus.operators.pairing import pair_closest_first
from geocensus.operators.similarity import trigram_similarity_join, edit_distance_join

pytestmark = pytest.mark.usefixtures("as_if_large")


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def words(rng, n, lengths, alphabet="abđ"):
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n)}
    )


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_forward_fill_is_independent_of_block_size(spark, block_rows):
    rng = random.Random(0)
    rows, expected = [], []
    for file in "ab":
        labels = [None, None]
        for row_no in sorted(rng.sample(range(-50, 400), 150)):
            raw_labels = [
                rng.choices([None, "", f"label {row_no}"], [25, 1, 1])[0]
                for _ in labels
            ]
            labels = [
                previous if current is None else current
                for current, previous in zip(raw_labels, labels)
            ]
            rows.append((file, row_no, *raw_labels))
            expected.append((file, row_no, *labels))
    rng.shuffle(rows)
    report_df = spark.createDataFrame(
        rows, "file string, row_no long, city string, district string"
    )
    assert (
        sorted(pivots.forward_fill(report_df, block_rows=block_rows).collect())
        == expected
    )


def test_ordered_scan_carries_state_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None, f"rare {i}"]), i, rng.randrange(9))
        for i in range(400)
    ]
    expected = {}
    for group in {row[0] for row in rows}:
        _, positions, weights = zip(*(row for row in rows if row[0] == group))
        expected |= zip(
            positions,
            zip(
                accumulate(weights, initial=0),
                (None, *positions),
                (*positions[1:], None),
            ),
        )
    result_df = ordered_scan(
        spark.createDataFrame(rows, ["g", "i", "w"]),
        ["g"],
        ["i"],
        {"before": "w"},
        ["i"],
    )
    assert {
        row[0]: row[1:]
        for row in result_df.select("i", "before", "previous.i", "next.i").collect()
    } == expected


@pytest.mark.parametrize("mostly_small", [False, True])
def test_running_sums_handle_ties_and_subgroups_in_small_and_large_groups(
    spark, monkeypatch, mostly_small
):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_TASK", 10)
    rng = random.Random(3)
    groups = [
        rng.choice(["hot"] * 4 + [None, f"rare {i % 40}", f"rare {i % 50}"])
        for i in range(400)
    ]
    rows = [
        (
            group,
            rng.choice([None, *range(12)]),
            rng.choice(["a", "b", None]),
            rng.randrange(9),
        )
        for group in groups
    ]
    rows += rows[:50]

    def compute_expected_sums(group, sort_key, kind, _):
        window_rows = [
            row
            for row in rows
            if row[0] == group
            and (row[1] is None or sort_key is not None and row[1] <= sort_key)
        ]
        return sum(row[3] for row in window_rows), sum(
            row[3] for row in window_rows if row[2] == kind
        )

    df = spark.createDataFrame(rows, "g string, i int, k string, w int")
    sums = {"of_all": "w", "of_kind": "w"}
    options = {
        "alike": {"of_kind": "k"},
        "inclusive": True,
        "mostly_small": mostly_small,
    }
    result_df = ordered_scan(df, ["g"], ["i"], sums, **options).select(
        *df.columns, *sums
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, *compute_expected_sums(*row)) for row in rows
    )


def test_skewed_group_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_TASK", 10)
    df = spark.range(10_000).selectExpr("if(id % 2 = 0, -1, id % 999) AS g", "id")
    result_df = ordered_scan(df, ["g"], ["id"], {"before": "1L"}, mostly_small=True)
    hot_key_rows = (
        result_df.selectExpr("g", "id", "before", "spark_partition_id() AS task")
        .filter("g = -1")
        .collect()
    )
    assert [row.before for row in sorted(hot_key_rows)] == list(range(5_000))
    assert max(Counter(row.task for row in hot_key_rows).values()) < 2_500


def test_dense_ordinals_follow_code_point_order(spark):
    labels = words(
        random.Random(2), 300, [0, 1, 2, 3], "aZđ\N{FULLWIDTH TILDE}\N{GRINNING FACE}"
    )
    df = spark.createDataFrame(
        [(label,) for label in [*labels, None] * 2], "label string"
    )
    assert dict(dense_ordinals(df, ["label"], "n").collect()) == {
        label: n for n, label in enumerate(labels)
    }


def test_linkage_uses_strictest_tier_with_a_candidate(spark):
    def make_normalized_df(rows, first_column):
        df = spark.createDataFrame(rows, [first_column, "ward", "ward_title"])
        single_district_df = df.selectExpr(
            "*", "'C' AS city", "'D' AS district", "'T' AS dist_title"
        )
        return with_normalized_keys(single_district_df, WARD.spelling)

    map_wards = [
        ("a", "Hòa", "Xã"),
        ("b", "Hòa", "Xã"),
        ("c", "Hoà", "Phường"),
        ("d", "An", None),
        ("e", None, "Xã"),
    ]
    units_df = make_normalized_df(map_wards, "ward_id")
    cases = {
        "tie": ("Hòa", "Xã", 1, ["a", "b"]),
        "title beats accents": ("Hòa", "Phường", 2, ["c"]),
        "stale title": ("Hoà", "ThịTrấn", 3, ["c"]),
        "plain": ("HOA", "ThịTrấn", 4, ["a", "b", "c"]),
        "null titles differ": ("An", None, 3, ["d"]),
        "null names differ": (None, "Xã", None, []),
        "unknown": ("Mới", "Xã", None, []),
    }
    records_df = make_normalized_df(
        [(case, ward, title) for case, (ward, title, _, _) in cases.items()], "topic"
    )
    all_matches = [
        (case, unit, tier, len(ids))
        for case, (_, _, tier, ids) in cases.items()
        for unit in ids or [None]
    ]
    assert sorted(
        linkage.find_all_matches(records_df, units_df, WARD, ["topic"]).collect()
    ) == sorted(all_matches)
    lowest_id_matches = {match[0]: match for match in reversed(all_matches)}
    assert sorted(
        linkage.find_best_match(records_df, units_df, WARD, ["topic"]).collect()
    ) == sorted(lowest_id_matches.values())


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    left, right = (
        [(rng.choice("gh"), word) for word in words(rng, 200, range(10))]
        for _ in range(2)
    )
    dfs = spark.createDataFrame(left, ["g", "a"]), spark.createDataFrame(
        [*right, ("g", None)], ["g", "b"]
    )
    distances = [
        (g, a, b, edit_distance(a, b))
        for (g, a), (h, b) in product(left, right)
        if g == h
    ]
    result_df = edit_distance_join(dfs[0], "a", dfs[1], "b", ["g"], max_edits)
    assert sorted(result_df.collect()) == sorted(
        pair for pair in distances if pair[3] <= max_edits
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_trigram_join_matches_brute_force_for_any_name_length(spark, threshold):
    rng = random.Random(3)
    text = "".join(rng.choices("abcdefghijk", k=90))
    vocabulary = sorted(
        {
            *words(rng, 400, range(1, 9)),
            *(text[rng.randrange(9) : end] for end in range(10, 90)),
        }
    )
    is_left = {name: rng.random() < 0.5 for name in vocabulary}
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in vocabulary
        if len(name) >= 3
    }
    pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in product(trigrams, trigrams)
        if is_left[a] and not is_left[b]
    ]
    result_df = trigram_similarity_join(
        spark.createDataFrame(list(is_left.items()), ["name", "is_left"]), threshold
    )
    assert sorted(result_df.collect()) == sorted(
        pair for pair in pairs if pair[2] >= threshold
    )


@pytest.mark.parametrize("names_per_pass", [9, 999])
def test_pairing_matches_sequential_greedy_algorithm(spark, names_per_pass):
    rng = random.Random(4)
    sizes = {
        "even": (22, 25),
        "few units": (20, 3),
        "few names": (2, 40),
        "no units": (12, 0),
        "no names": (0, 3),
    }
    names = [
        (group, name)
        for group, (n, _) in sizes.items()
        for name in words(rng, n, range(7))
    ]
    units = [
        (group, f"{group} {i}", rng.choice(["ab", *words(rng, 2, range(7))]))
        for group, (_, n) in sizes.items()
        for i in range(n)
    ]
    pairs = sorted(
        (edit_distance(name, unit_name), name, unit, group)
        for (group, name), (unit_group, unit, unit_name) in product(names, units)
        if group == unit_group
    )
    expected, matched = [], set()
    for distance, name, unit, group in pairs:
        if not matched & {(group, name), unit}:
            matched |= {(group, name), unit}
            expected.append((group, name, unit, distance))
    result_df = pair_closest_first(
        spark.createDataFrame(names, ["g", "name"]),
        spark.createDataFrame(units, ["g", "unit_id", "unit_name"]),
        ["g"],
        names_per_pass,
    )
    assert sorted(result_df.collect()) == sorted(expected)


def make_sample_graph(rng, chain_length):
    """Return the edge list and adjacency sets of a graph made of a chain, a star and random edges."""
    edges = [(i, i + 1) for i in range(chain_length)] + [
        (1000, i) for i in range(1001, 1100)
    ]
    edges += {tuple(sorted(rng.sample(range(2000, 2120), 2))) for _ in range(110)}
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return edges, neighbours


def test_connected_components_with_random_node_ids(spark):
    rng = random.Random(5)
    edges, neighbours = make_sample_graph(rng, 600)
    random_ids = dict(
        zip(neighbours, map(str, rng.sample(range(10**6), len(neighbours))))
    )
    expected, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        expected.append(sorted(random_ids[node] for node in component))
    actual = defaultdict(list)
    edges_df = spark.createDataFrame(
        [(random_ids[a], random_ids[b]) for a, b in edges], ["id_a", "id_b"]
    )
    for node, label in sorted(
        graphs.connected_components(edges_df, edges_in_memory=50).collect()
    ):
        actual[label].append(node)
    assert sorted(actual.values()) == sorted(expected)


@pytest.mark.parametrize("edges_in_memory", [150, 10_000])
def test_fill_from_neighbours_matches_breadth_first_search(spark, edges_in_memory):
    rng = random.Random(6)
    edges, neighbours = make_sample_graph(rng, 300)
    known_values = {
        node: rng.uniform(0, 100) for node in (0, 300, 1001, 1002, *range(2000, 2015))
    }
    expected = layer = {node: (0, value) for node, value in known_values.items()}
    while layer:
        hops = next(iter(layer.values()))[0] + 1
        frontier = set().union(*(neighbours[node] for node in layer)) - set(expected)
        layer = {
            node: (
                hops,
                mean(layer[other][1] for other in neighbours[node] & layer.keys()),
            )
            for node in frontier
        }
        expected = expected | layer
    nodes = [(node, known_values.get(node)) for node in {*neighbours, 5000}]
    result_df = graphs.fill_from_neighbours(
        spark.createDataFrame(nodes, "node long, value double"),
        spark.createDataFrame([*edges, (0, 7777), (5000, 7777)], ["id_a", "id_b"]),
        edges_in_memory,
    )
    assert {row.node: row[1:] for row in result_df.collect()} == {
        node: pytest.approx(expected.get(node, (None, None))) for node, _ in nodes
    }


def test_null_component_with_random_ids_is_filled_in_one_pass(spark, monkeypatch):
    ids = random.Random(7).sample(range(10**6), 41)
    calls = []
    map_rows = graphs.map_rows
    monkeypatch.setattr(
        graphs, "map_rows", lambda *args: calls.append(1) or map_rows(*args)
    )
    nodes_df = spark.createDataFrame(
        [(node, 1.0 if node == ids[0] else None) for node in ids],
        "node long, value double",
    )
    result_df = graphs.fill_from_neighbours(
        nodes_df, spark.createDataFrame(list(zip(ids, ids[1:])), ["id_a", "id_b"])
    )
    assert dict(result_df.select("node", "hops").collect()) == {
        node: hops for hops, node in enumerate(ids)
    }
    # One pass labels the connected components of null-valued nodes, and one fills them.
    assert len(calls) == 2


@pytest.mark.parametrize("links_in_memory", [60, 10_000])
def test_select_sites_matches_sequential_greedy_algorithm(spark, links_in_memory):
    rng = random.Random(8)
    points = [complex(rng.uniform(0, 12), rng.uniform(0, 12)) for _ in range(200)]
    uncovered = {target: rng.randint(1, 3) for target in range(150)}
    targets_by_site = [
        {target for target in uncovered if abs(points[target] - point) < 1.3}
        for point in points
    ]
    links = [
        (site, target, uncovered[target], 1)
        for site, targets in enumerate(targets_by_site)
        for target in targets
    ]
    expected = []
    while uncovered:
        site = max(
            range(len(points)),
            key=lambda candidate: sum(
                uncovered.get(target, 0) for target in targets_by_site[candidate]
            ),
        )
        covered = targets_by_site[site] & uncovered.keys()
        expected.append((site, sum(map(uncovered.pop, covered)), len(covered)))
    result_df = select_sites(
        spark.createDataFrame(links, ["site", "target", "weight", "n_served"]),
        links_in_memory,
    )
    assert (
        sorted(result_df.collect(), key=lambda row: (-row.gain, row.site)) == expected
    )
