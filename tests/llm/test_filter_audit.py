import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geocensus.llm import queries
from geocensus.llm.filter_audit import (
    audit_filters,
    sorted_difference,
    build_posting_lists,
    union,
)
from geocensus.llm.measures import compute_text_metrics
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    sort_rows,
    run_reference_sql,
    collect_sorted_tuples,
)


class ReadCountingList(list):
    """A list that counts calls to `__getitem__`."""

    n_reads = 0

    def __getitem__(self, place):
        self.n_reads += 1
        return super().__getitem__(place)


def test_sorted_merges_match_set_operations():
    rng = random.Random(1)
    for _ in range(500):
        sizes = rng.choices([0, 1, 5, 30, 60], k=rng.randint(2, 5))
        lists = [sorted(rng.sample(range(60), size)) for size in sizes]
        assert union(lists) == sorted(set().union(*lists))
        assert sorted_difference(*lists[:2]) == sorted(set(lists[0]) - set(lists[1]))


def test_sorted_merges_use_galloping_search_on_long_lists():
    long_list = ReadCountingList(range(1_000_000))
    short_list = [5, 400_000, 999_990]
    assert (
        union([short_list, long_list]) == long_list
        and sorted_difference(short_list, long_list) == []
        and len(sorted_difference(long_list, short_list)) == 999_997
    )
    assert long_list.n_reads < 400


def simulate_filter_audit(rows, filter_names, orders):
    """Compute the expected audit by brute force. Each row is (group key, one failure flag per filter, tracked flag)."""
    for group_key in {row[0] for row in rows}:
        group_rows = [
            dict(zip([*filter_names, "good"], row[1:]))
            for row in rows
            if row[0] == group_key
        ]
        steps, shapley = [], Counter()
        for order in orders:
            remaining = group_rows
            for step, name in enumerate(order, start=1):
                removed, remaining = [row for row in remaining if row[name]], [
                    row for row in remaining if not row[name]
                ]
                failures = [row for row in group_rows if row[name]]
                exclusive_failures = [
                    row
                    for row in failures
                    if sum(bool(row[other]) for other in order) == 1
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failures) - len(removed),
                    len(exclusive_failures),
                )
                steps.append(
                    (
                        group_key,
                        list(order),
                        step,
                        name,
                        *counts,
                        sum(bool(row["good"]) for row in removed),
                    )
                )
                shapley[name] += len(removed)
        yield from ((*step, shapley[step[3]]) for step in steps)


def test_audit_matches_brute_force_for_all_filter_orders(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["en", "en", "fr", None]), *rng.choices([True, False, None], k=4))
        for _ in range(500)
    ]
    expected = simulate_filter_audit(rows, "xyz", list(permutations("xyz")))

    # These column names deliberately collide with the audit's internal columns.
    docs_df = make_df(
        spark,
        rows,
        step=pa.string(),
        **dict.fromkeys(["id", "part", "lists", "meets"], pa.bool_()),
    )
    failure_conditions = {"x": F.col("id"), "y": F.col("part"), "z": F.col("lists")}
    audit_df = audit_filters(
        docs_df,
        failure_conditions,
        F.col("step"),
        {"good": F.col("meets")},
        ids_per_range=32,
    )
    assert collect_sorted_tuples(audit_df, *audit_df.columns) == sort_rows(expected)


def test_audits_forty_filters_with_explicit_orders(spark):
    rng = random.Random(3)
    filter_names = [f"f{i}" for i in range(40)]
    rows = [
        (
            rng.choice(["en", "fr"]),
            *(rng.random() < 0.04 for _ in filter_names),
            i % 2 == 0,
        )
        for i in range(300)
    ]
    orders = [
        filter_names,
        filter_names[::-1],
        rng.sample(filter_names, len(filter_names)),
    ]
    docs_df = make_df(
        spark,
        rows,
        lang=pa.string(),
        **dict.fromkeys([*filter_names, "good"], pa.bool_()),
    )
    failure_conditions = {name: F.col(name) for name in filter_names}
    audit_df = audit_filters(
        docs_df,
        failure_conditions,
        F.col("lang"),
        {"good": F.col("good")},
        orders,
        ids_per_range=32,
    )
    assert collect_sorted_tuples(audit_df, *audit_df.columns) == sort_rows(
        simulate_filter_audit(rows, filter_names, orders)
    )
    with pytest.raises(ValueError, match="each filter once"):
        audit_filters(
            docs_df, failure_conditions, F.col("lang"), orders=[filter_names[1:]]
        )


def test_large_group_is_split_into_bounded_id_ranges(spark):
    postings = build_posting_lists(
        spark.range(5_000), F.lit("en"), [F.col("id") % 2 == 0], ids_per_range=100
    ).collect()
    assert max(row.n_rows for row in postings) == 100
    assert len({row_id for row in postings for row_id in row.lists[0]}) == 2_500


def test_rejects_too_many_filter_permutations(spark):
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filters(spark.range(1), dict.fromkeys("abcdefgh", F.lit(True)), F.lit(""))


def test_text_metrics_handle_edge_cases(spark):
    rows = [*EDGE_CASE_ROWS, (20, "a A a # $$ ÄB\N{NO-BREAK SPACE}c"), (21, "one")]
    expected = []
    for doc_id, text in ((doc_id, text or "") for doc_id, text in rows):
        words = text.encode().split()
        lower_id_texts = [
            other_text or ""
            for other_id, other_text in rows
            if None not in (doc_id, other_id) and other_id < doc_id
        ]
        counts = (len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[#$%&*|]"))
        expected.append(
            (
                doc_id,
                len(words),
                len(set(words)),
                len(text),
                *counts,
                text in lower_id_texts,
            )
        )
    metrics_df = compute_text_metrics(make_df(spark, rows))
    assert collect_sorted_tuples(metrics_df, *metrics_df.columns) == sort_rows(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_query_matches_reference_sql_on_edge_cases_and_empty_input(
    spark, tmp_path, rows
):
    docs_df = make_df(spark, rows).withColumn(
        "lang", F.expr("CASE doc_id % 3 WHEN 0 THEN 'en' WHEN 1 THEN '' END")
    )
    labels = [(4, 1, 0), (4, 1, 1), (8, 0, None), (None, 1, 1), (9, 1, 1), (99, 1, 1)]
    labels = make_df(
        spark, labels, **dict.fromkeys(["doc_id", "quality", "toxic"], pa.int64())
    )
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    pq.write_table(labels.toArrow(), tmp_path / "labels.parquet")
    assert_same_rows(
        queries.filter_interactions(spark, str(tmp_path)),
        run_reference_sql("filter_interactions", str(tmp_path)),
    )


def test_query_matches_reference_sql_on_sample(spark, sample_dir):
    assert_same_rows(
        queries.filter_interactions(spark, sample_dir),
        run_reference_sql("filter_interactions", sample_dir),
    )
