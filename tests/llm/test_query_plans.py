"""Test the physical plan properties that the queries need to run at scale."""

import re

import pytest

from geocensus.llm import chat, queries, sharding
from geocensus.storage import store

pytestmark = pytest.mark.usefixtures("as_if_large")


def chat_examples(spark, data_dir):
    return chat.build_prefix_examples(
        queries.read_table(spark, data_dir, "conversations")
    )


@pytest.fixture
def plans_of(spark, sample_dir, monkeypatch):
    """Return a function that lists the physical plans of a query's materialized intermediates, then of its result."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        sharding, "store", lambda df: captured_dfs.append(df) or store(df)
    )

    def get_plans(query) -> list[str]:
        captured_dfs.append(query(spark, sample_dir))
        return [
            df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
        ]

    return get_plans


@pytest.mark.parametrize(
    "query",
    [
        chat_examples,
        queries.license_report,
        queries.document_shards,
        queries.duplicate_texts,
        queries.url_verdicts,
    ],
)
def test_query_avoids_python_udfs_and_non_equi_joins(plans_of, query):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans_of(query))
    )


def test_encoding_does_not_shuffle(plans_of):
    assert "Exchange" not in "".join(plans_of(queries.piece_round_trip))


def test_scoring_does_not_shuffle_and_fitting_moves_only_sampled_texts(plans_of):
    labels_plan, examples_plan, scoring_plan = plans_of(queries.quality_scores)
    assert "Exchange" not in scoring_plan and "ExistingRDD" not in scoring_plan
    assert "text#" not in labels_plan
    assert set(re.findall(r"\w+Join", examples_plan)) == {"BroadcastHashJoin"}
