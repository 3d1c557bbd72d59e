import re

from geocensus.llm import queries
from geocensus.llm.license_texts import BASE_PHRASES, NOTICES, LicenseTemplate
from geocensus.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    sort_rows,
    ascii_lower,
    make_prose,
    read_table_rows,
    collect_sorted_tuples,
)

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
# These license statements are synthetic test data.
LICENSE_ROWS = [
    (30, "CC-BY cc by, CC\nBY MIT License"),
    (30, "CC-BY cc by, CC\nBY MIT License"),
    (None, "apache license"),
    (31, "gnu general public licence, émit license, gnu general, cc"),
    (32, make_prose(1, 30_000) + "GNU General_Public License"),
    (33, "cc by " * 2_000),
]


def brute_force_license_matches(rows):
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, ascii_lower(text))
        phrases = [(phrase.label, phrase.text.split()) for phrase in BASE_PHRASES]
        matches = [
            (pos, label)
            for pos in range(len(words))
            for label, tokens in phrases
            if words[pos : pos + len(tokens)] == tokens
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(positions, default=None), max(
            positions, default=None
        ), labels


def test_license_name_matches_equal_brute_force(spark, sample_dir, tmp_path):
    rows = (
        EDGE_CASE_ROWS
        + LICENSE_ROWS
        + read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.license_report(spark, str(tmp_path))
    assert collect_sorted_tuples(report, *BASE_COLUMNS) == sort_rows(
        brute_force_license_matches(rows)
    )
    for base_labels, labels, score in collect_sorted_tuples(
        report.filter("n_base > 0"), "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= set(labels.split(",")) and score == 1


def test_edited_notice_matches_as_one_span_across_diagonals(spark):
    words = [f"w{i}" for i in range(40)]
    edited = [
        *words[:10],
        "added",
        "twice",
        *words[10:20],
        *words[21:30],
        "other",
        *words[31:],
    ]
    rows = [
        (1, " ".join(["before", *edited, "after"])),
        (2, " ".join(words * 2)),
        (3, " ".join(words[:20])),
        (
            4,
            " ".join(
                word
                for start in (8, 0, 24, 16, 32)
                for word in words[start : start + 8]
            ),
        ),
    ]
    spans = scan_licenses(
        make_df(spark, rows), [LicenseTemplate("own", " ".join(words), 0.8)]
    ).spans
    expected = [(1, 1, 42, 0.9), (2, 0, 40, 1), (2, 40, 80, 1)]
    assert (
        collect_sorted_tuples(spans, "doc_id", "start_word", "end_word", "score")
        == expected
    )


def test_each_standard_notice_matches_only_its_own_template(spark):
    rows = [
        (i, f"{make_prose(i, 9)} {notice.text} {make_prose(0, 9)}")
        for i, notice in enumerate(NOTICES)
    ]
    spans = scan_licenses(make_df(spark, rows), NOTICES).spans
    assert collect_sorted_tuples(spans, "doc_id", "label", "score") == [
        (i, notice.label, 1) for i, notice in enumerate(NOTICES)
    ]


def test_empty_input_returns_no_rows(spark):
    assert [df.collect() for df in scan_licenses(make_df(spark, []))] == [[], []]
