"""Tests for rule packs that are too large to inline in a query plan. All rules and labels are synthetic."""

import random

import pytest

from geocensus import rules as rule_packs
from geocensus.jobs import get_jobs
from geocensus.levels import WARD
from geocensus.operators import cleaning
from geocensus.operators.rule_index import SubstringIndex
from geocensus.rules import NameRules, Rule
from tests.comparing import assert_same_rows, run_reference_sql


def apply_rules_sequentially(label: str, rules: list[tuple]) -> tuple[str, list[int]]:
    applied = []
    for rule_no, pattern, replacement in sorted(rules):
        if pattern in label:
            label = label.replace(pattern, replacement) if pattern else label
            applied.append(rule_no)
    return label, applied


def test_interdependent_rules_are_applied_once_each_in_order(spark):
    rng = random.Random(1)

    def make_random_text(*lengths: int) -> str:
        return "".join(rng.choices("abđ😀 \n.", k=rng.choice(lengths)))

    rules = [
        (rule_no, make_random_text(2, 2, 3, 5), make_random_text(0, 1, 2, 3))
        for rule_no in rng.sample(range(-99, 99), 24)
    ]
    rules += [(100, "", "never"), (101, "x" * 20, "y"), (102, "y", "x" * 21)]
    labels = [make_random_text(*range(9)) for _ in range(400)] + [
        "z" * 100_000 + "x" * 41
    ]
    index = SubstringIndex(
        spark.createDataFrame(rules, ["rule_no", "pattern", "replacement"])
    )
    actual = index.corrections(
        spark.createDataFrame([(label,) for label in [*labels, None]], ["label"])
    )
    assert sorted(actual.collect()) == sorted(
        (label, *apply_rules_sequentially(label, rules)) for label in set(labels)
    )


def test_long_rule_chain_resolves_in_few_iterations(spark, monkeypatch):
    chain = spark.range(9_000).selectExpr(
        "id", "'<' || id || '>'", "'<' || (id + 1) || '>'"
    )
    index = SubstringIndex(chain.toDF("rule_no", "pattern", "replacement"))
    calls = []
    monkeypatch.setattr(
        index,
        "candidates",
        lambda texts: calls.append(1) or SubstringIndex.candidates(index, texts),
    )
    actual = index.corrections(
        spark.createDataFrame([("<0>",), ("<8999> <5000>",)], ["label"])
    )
    assert sorted(actual.collect()) == [
        ("<0>", "<9000>", list(range(9_000))),
        ("<8999> <5000>", "<9000> <9000>", list(range(5_000, 9_000))),
    ]
    assert len(calls) == 6


@pytest.fixture(scope="module")
def large_pack(spark):
    """Return a pack of 50,000 correction rules and 50,000 title rules, each set sharing a common prefix."""
    ids = spark.range(50_000)
    corrections = ids.selectExpr(
        "10 + id", "'census_ward'", "'Phường số ' || id || '.'", "'P' || id || '. Mới'"
    )
    titles = ids.selectExpr(
        "100000 + id", "'title'", "'p' || id || '.'", "'Title' || id"
    )
    extra_rules = [
        (1, "census_ward", "Mới", "TooEarly"),
        (2, "census_ward", "Ph.", "Phường"),
        (60_000, "census_ward", "7. Mới", "7. Mới 007"),
        (3, "title", "p49", "First"),
        (4, "census_city", "Hoá", "Hóa"),
    ]
    return NameRules.from_table(
        spark.createDataFrame(extra_rules, list(Rule._fields))
        .union(corrections)
        .union(titles)
    )


def test_large_pack_normalizes_labels_without_being_inlined(spark, large_pack):
    assert large_pack.rules == (Rule(4, "census_city", "Hoá", "Hóa"),)
    with pytest.raises(ValueError, match="too many rules"):
        large_pack.pairs("census_ward")
    expected = {
        "Phường số 12.": ("Mới", "Title12"),
        "Ph. số 31337.": ("Mới007", "Title31337"),
        "Phường số 49999.": ("999.Mới", "First"),
        "Phường số 50000.": ("Phườngsố50000.",) * 2,
        "P5.\t007": ("7", "Title5"),
        None: (None, None),
    }
    df = spark.createDataFrame(
        [(label, "Hoá", "D", label) for label in expected] * 2, ["label", *WARD.names]
    )
    normalized = cleaning.normalize_labels(df, WARD, large_pack).collect()
    assert len(normalized) == 2 * len(expected) and {
        row.city for row in normalized
    } == {"Hóa"}
    assert {row.label: (row.ward, row.ward_title) for row in normalized} == expected


def test_index_returns_few_candidates_for_rules_with_common_prefix(spark, large_pack):
    texts = spark.range(0, 50_000, 50).selectExpr("'Phường số ' || id || '.' AS text")
    assert (
        1_000
        <= SubstringIndex(large_pack.to_join("census_ward")).candidates(texts).count()
        < 3_000
    )


@pytest.mark.parametrize(
    "job",
    [
        "split_title",
        "correction_usage",
        "normalize_admin",
        "clean_wards",
        "clean_survey",
        "stream_match_rate",
    ],
)
def test_jobs_match_reference_sql_with_rule_inlining_disabled(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(rule_packs, "INLINE_RULES", 0)
    assert_same_rows(
        get_jobs()[job](spark, awkward_dir), run_reference_sql(job, awkward_dir)
    )
