import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from geocensus.llm import jaccard, queries, shingles, voronoi
from geocensus.llm.words import Ragged
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    sort_rows,
    ascii_lower,
    make_prose,
    run_reference_sql,
    collect_sorted_tuples,
)


def shingle_set(text, n_words):
    words = ascii_lower(text).encode().split()
    return frozenset(
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    )


def find_similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (overlap := len(a & b)) >= threshold * (len(a) + len(b) - overlap)
    }


def find_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def make_near_duplicate_texts(seed):
    """Generate chain- and star-shaped clusters of edited copies, texts with a shared prefix, and very short texts."""
    rng, texts = random.Random(seed), []
    for cluster_id, n_copies in enumerate([1, 2, 3, 8, 40, 40]):
        words = make_prose(cluster_id, rng.randint(30, 140)).split()
        for _ in range(n_copies):
            edited = list(words)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(edited))
                edited[pos : pos + rng.randint(0, 2)] = [
                    f"new{rng.randrange(99)}"
                ] * rng.randint(0, 1)
            texts.append(" ".join(edited))
            words = edited if cluster_id % 2 else words
    texts += [make_prose(77, 60) + make_prose(100 + i, i) for i in range(30)]
    return texts + [" ".join(rng.choices("aB", k=rng.randint(1, 9))) for _ in range(40)]


def make_similarity_chains(n_groups, sets_per_group):
    """Generate disjoint groups of sliding-window sets whose similarity decreases with distance within the group."""
    starts = [
        1_000 * group + offset
        for group in range(n_groups)
        for offset in range(sets_per_group)
    ]
    return [frozenset(range(start, start + 60)) for start in starts]


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (3, 6, 8, 9, 10)]
)
def test_similar_sets_share_enough_signatures(threshold):
    for seed in range(5):
        texts = make_near_duplicate_texts(seed)
        sets = shingles.build_shingle_sets(pa.array(texts), 2)
        assert sets.lengths.tolist() == [len(shingle_set(text, 2)) for text in texts]
        signatures, set_indices, min_shared = shingles.compute_partition_signatures(
            sets, threshold
        )
        signatures_by_set = [
            set(signatures[set_indices == i].tolist()) for i in range(len(texts))
        ]
        for i, j in find_similar_pairs(
            [shingle_set(text, 2) for text in texts], threshold
        ):
            assert len(signatures_by_set[i] & signatures_by_set[j]) >= max(
                min_shared[i], min_shared[j]
            )


@pytest.mark.parametrize("spanning", [False, True])
def test_local_join_matches_brute_force(spanning):
    sets = [
        frozenset(map(hash, shingle_set(text, 3)))
        for text in make_near_duplicate_texts(0)
    ] + make_similarity_chains(3, 90)
    ragged = Ragged.of_lists(pa.array(map(list, sets)))
    adjacency = voronoi.join_sets_locally(ragged, Fraction("0.9"), spanning)
    actual = {tuple(sorted((a, b))) for a, neighbors in adjacency for b in neighbors}
    expected = find_similar_pairs(sets, Fraction("0.9"))
    assert actual <= expected if spanning else actual == expected
    assert find_connected_components(len(sets), actual) == find_connected_components(
        len(sets), expected
    )


@pytest.mark.parametrize("spanning", [False, True])
def test_large_regions_are_split_into_cells_and_blocks(spark, spanning):
    sets = make_similarity_chains(6, 50)
    rows = [(0, node, list(elements)) for node, elements in enumerate(sets)]
    members_df = make_df(
        spark, rows, first=pa.int64(), number=pa.int64(), shingles=pa.list_(pa.int64())
    )
    members_df = members_df.selectExpr("first AS region", "number AS node", "shingles")
    actual = set(
        collect_sorted_tuples(
            voronoi.join_regions(
                members_df, Fraction("0.9"), spanning, sets_per_task=20
            ),
            "*",
        )
    )
    expected = find_similar_pairs(sets, Fraction("0.9"))
    assert actual <= expected if spanning else actual == expected
    assert find_connected_components(len(sets), actual) == find_connected_components(
        len(sets), expected
    )


def test_jaccard_join_returns_all_similar_pairs(spark):
    texts = make_near_duplicate_texts(1)
    membership_df, edges_df = jaccard.jaccard_join(
        make_df(spark, list(enumerate(texts))), sets_per_task=12
    )
    set_ids = dict(collect_sorted_tuples(membership_df, "doc_id", "set_id"))
    edges = set(collect_sorted_tuples(edges_df, "*"))
    pairs = combinations(range(len(texts)), 2)
    actual = {
        (i, j)
        for i, j in pairs
        if set_ids[i] == set_ids[j] or tuple(sorted((set_ids[i], set_ids[j]))) in edges
    }
    assert actual == find_similar_pairs(
        [shingle_set(text, 5) for text in texts], Fraction("0.8")
    )


def test_connected_components_match_brute_force_on_edge_cases(spark, as_if_large):
    borderline_texts = [
        " ".join(f"w{i}" for i in range(n_words)) for n_words in (11, 12, 14)
    ]
    rows = EDGE_CASE_ROWS + list(
        enumerate(
            [*make_near_duplicate_texts(2), *borderline_texts, make_prose(12, 39_000)],
            100,
        )
    )
    sets = [shingle_set(text, 3) for _, text in rows]
    labels = find_connected_components(
        len(rows), find_similar_pairs(sets, Fraction("0.9"))
    )
    labeled_ids = [
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ]
    component_members = [
        [doc_id for doc_id, other_label in labeled_ids if other_label == label]
        for label in labels
    ]
    expected = [
        (row[0], len(doc_shingles), min(member_ids, default=None))
        for row, doc_shingles, member_ids in zip(rows, sets, component_members)
    ]
    result_df = jaccard.find_near_duplicate_groups(
        make_df(spark, rows), shingle_words=3, threshold=0.9, sets_per_task=12
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == sort_rows(expected)


def test_repeated_rows_are_deduplicated_before_region_join(spark, monkeypatch):
    join_inputs = []

    def spy_join_regions(members_df, *args):
        join_inputs.extend(collect_sorted_tuples(members_df, "region", "node"))
        return voronoi.join_regions(members_df, *args)

    monkeypatch.setattr(jaccard, "join_regions", spy_join_regions)
    rows = [(None, make_prose(1, 200))] * 2_000 + [
        (7, make_prose(1, 200) + "more"),
        (8, make_prose(2, 200)),
    ]
    result_df = jaccard.find_near_duplicate_groups(make_df(spark, rows))
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == sort_rows(
        [(None, 7)] * 2_000 + [(7, 7), (8, 8)]
    )
    assert len(join_inputs) == len(set(join_inputs)) == 2


def test_query_matches_reference_sql_on_sample(spark, sample_dir):
    assert_same_rows(
        queries.similar_documents(spark, sample_dir),
        run_reference_sql("similar_documents", sample_dir),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " "), (3, " ")]])
def test_blank_documents_are_not_near_duplicates(spark, rows):
    assert (
        collect_sorted_tuples(
            jaccard.drop_near_duplicates(make_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )
