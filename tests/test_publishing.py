"""Tests for job outputs, raw file ingestion and resuming an interrupted release."""

import csv
import json

import pytest

from geocensus import cli
from geocensus.jobs import get_jobs
from geocensus.plans import census, publish, release, revisions, shapes, stores
from geocensus.sources.tables import Tables
from geocensus.vietnam import VIETNAM_2019_RULES
from tests import country
from tests.comparing import assert_same_rows, run_reference_sql


def part_files(folder) -> set:
    return set(folder.glob("part-*"))


@pytest.mark.parametrize("name", ["ward_boundaries", "ward_population", "full_release"])
def test_raw_file_jobs_match_table_based_results(spark, awkward_dir, tmp_path, name):
    assert_same_rows(
        get_jobs()[f"{name}_from_files"](spark, awkward_dir, str(tmp_path)),
        run_reference_sql(name, awkward_dir),
    )
    unreadable = dict(spark.read.parquet(str(tmp_path / "unreadable_files")).collect())
    expected = {"cut": "damaged", "empty": "empty", "alone": "incomplete"}
    assert {
        (path.split("/")[0], status) for path, status in unreadable.items()
    } == expected.items()


def test_duplicate_uploads_do_not_change_ward_population(spark, awkward_dir, tmp_path):
    uploads = country.make_edge_case_tables()["source_files"]
    duplicates = [{**file, "path": "again " + file["path"]} for file in uploads]
    data_dir = country.write_tables(tmp_path, {"source_files": uploads + duplicates})
    assert_same_rows(
        publish.ward_population_from_files(spark, data_dir),
        run_reference_sql("ward_population", awkward_dir),
    )


@pytest.mark.parametrize("job", [release.full_release, release.full_release_from_files])
def test_interrupted_release_resumes_and_new_release_overwrites_it(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    write_csv = release.write_csv

    def interrupt_households_write(df, path, mode):
        if path.endswith("ward_households"):
            write_csv(df.limit(1), path, mode)
            raise InterruptedError
        write_csv(df, path, mode)

    def run_until_interrupted(data_dir):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(release, "write_csv", interrupt_households_write)
            job(spark, data_dir, str(tmp_path))
        folders = [
            tmp_path / "ward_boundaries",
            tmp_path / "ward_population",
            *tmp_path.glob("_staging/*"),
        ]
        return set().union(*map(part_files, folders))

    expected = run_reference_sql("full_release", awkward_dir)
    completed_files = run_until_interrupted(awkward_dir)
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)
    assert completed_files and all(file.exists() for file in completed_files)

    # Neither a completed release nor an interrupted run on different inputs is resumed.
    stale_files = run_until_interrupted(
        country.write_tables(tmp_path / "other", country.make_edge_case_tables(seed=1))
    )
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)
    assert not any(file.exists() for file in completed_files | stale_files)

    row_counts = {row["output"]: row["n_rows"] for row in expected.to_pylist()}
    collections = [
        json.loads(file.read_bytes())
        for file in part_files(tmp_path / "ward_boundaries")
    ]
    features = [
        feature for collection in collections for feature in collection["features"]
    ]
    assert len(features) == row_counts["ward_boundaries"]
    records = []
    for file in part_files(tmp_path / "ward_population"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    assert len(records) == row_counts["ward_population"]
    assert (
        list(records[0])
        == run_reference_sql("ward_population", awkward_dir).column_names
    )


def test_validation_writes_every_row_to_exactly_one_table(spark, awkward_dir, tmp_path):
    violations_df = census.count_validation(spark, awkward_dir, str(tmp_path))
    valid_df = spark.read.parquet(str(tmp_path / "sound_census_rows"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_census_rows"))
    assert (
        quarantined_df.count()
        == violations_df.select("file", "row_no").distinct().count()
    )
    assert_same_rows(
        valid_df.union(quarantined_df.drop("faults")),
        run_reference_sql("flatten_pivot", awkward_dir),
    )


def test_repair_output_includes_wards_without_rings(spark, awkward_dir, tmp_path):
    n_wards_with_rings = (
        shapes.repair_rings(spark, awkward_dir, str(tmp_path))
        .select("gid_3")
        .distinct()
        .count()
    )
    repaired_df = spark.read.parquet(str(tmp_path / "repaired_wards"))
    assert (
        repaired_df.filter("geometry IS NOT NULL").count()
        == n_wards_with_rings
        < repaired_df.count()
        == 64
    )


@pytest.mark.parametrize("job", [stores.current_stores, revisions.merge_revisions])
def test_feed_merge_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)),
        run_reference_sql(job.__name__, awkward_dir),
    )


def test_every_revision_is_valid_or_quarantined(spark, awkward_dir, tmp_path):
    revisions.merge_revisions(spark, awkward_dir, str(tmp_path))
    quarantined_ids = [
        row.revision_id
        for row in spark.read.parquet(str(tmp_path / "quarantined_revisions")).collect()
    ]
    valid_ids = run_reference_sql("revision_history", awkward_dir)[
        "revision_id"
    ].to_pylist()
    input_ids = {
        row["revision_id"]
        for row in country.make_edge_case_tables()["census_revisions"]
    }
    assert quarantined_ids and sorted(quarantined_ids + valid_ids) == sorted(input_ids)


def test_cli_end_to_end_from_raw_files_to_csv(spark, tmp_path, capsys):
    for path, content in country.to_raw_files(country.make_edge_case_tables()).items():
        (tmp_path / "raw" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / path).write_bytes(content)
    cli.main(
        ["import", "--files", str(tmp_path / "raw"), "--data", str(tmp_path / "tables")]
    )
    assert Tables(spark, str(tmp_path / "tables")).rules == VIETNAM_2019_RULES
    cli.main(
        [
            "run",
            "ward_population_from_files",
            "--data",
            str(tmp_path / "tables"),
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert (
        part_files(tmp_path / "out" / "ward_population")
        and "pop_density" in capsys.readouterr().out
    )
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_jobs())
