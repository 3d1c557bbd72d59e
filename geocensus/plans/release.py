"""Publish all five outputs in a single resumable run."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from geocensus.functions.geometry import area_sqm
from geocensus.plans import publish
from geocensus.plans.publish import BoundaryOutput, CensusOutput
from geocensus.session import run_concurrently
from geocensus.sources.delimited import read_csv, write_csv
from geocensus.sources.delivery import FILE_NAMES, select_by_manifest, select_by_name
from geocensus.sources.tables import InputSource, Tables
from geocensus.storage import Location, OutputFolder, materialize, short_digest

BOUNDARY_OUTPUTS = (publish.DISTRICT_BOUNDARIES, publish.WARD_BOUNDARIES)
CENSUS_OUTPUTS = (
    publish.WARD_POPULATION,
    publish.DISTRICT_YOUNG_POPULATION,
    publish.WARD_HOUSEHOLDS,
)


class ReleaseRun:
    """Track the progress of a release with empty marker files in `_runs/<number>-<input version digest>/`.

    The latest run is resumed if it is incomplete and had the same inputs. Otherwise a new run starts
    with no completed steps, so a release never mixes outputs from different runs.
    `input_version` is any string that changes whenever the inputs change.
    """

    def __init__(self, outputs: OutputFolder, input_version: str):
        self.outputs = outputs
        runs_dir = outputs.root / "_runs"
        digest = short_digest(input_version)
        previous_runs = runs_dir.names()
        if (
            previous_runs
            and previous_runs[-1].endswith(digest)
            and not (runs_dir / previous_runs[-1] / "complete").exists()
        ):
            self._markers = runs_dir / previous_runs[-1]
        else:
            self._markers = runs_dir / f"{len(previous_runs):08d}-{digest}"
            self.mark("started")

    def mark(self, step: str) -> None:
        """Mark `step` as completed in this run."""
        (self._markers / step).touch()

    def write_once(self, name: str, write_fn: Callable[[], object]) -> None:
        """Write the output `name` unless this run has already committed it."""
        if not (
            (self._markers / name).exists()
            and (self.outputs.root / name).is_committed()
        ):
            write_fn()
            self.mark(name)

    def store_once(self, rows: DataFrame, name: str) -> DataFrame:
        """Persist an intermediate table under `_staging` to avoid recomputing it after a restart."""
        staging = OutputFolder(self.outputs.root / "_staging")
        self.write_once(f"_staging/{name}", lambda: staging.write_table(rows, name))
        return rows.sparkSession.read.schema(rows.schema).parquet(
            (staging.root / name).path
        )


def publish_release(inputs: InputSource, run: ReleaseRun) -> DataFrame:
    """Write the boundaries, link the census to the written boundaries, and return summary counts per output."""
    outputs = run.outputs

    def publish_boundaries(output: BoundaryOutput) -> DataFrame:
        run.write_once(output.name, lambda: output.write(inputs, outputs))
        return materialize(
            output.read(outputs)
            .withColumn("area_sqm", area_sqm("geometry"))
            .drop("geometry")
        )

    def publish_census(output: CensusOutput) -> DataFrame:
        path = outputs.claim(output.name).path
        output_df = output.rows(
            inputs, published_dfs[output.boundaries.name].distinct()
        )
        run.write_once(
            output.name, lambda: write_csv(output_df, path, mode="overwrite")
        )
        return read_csv(inputs.spark, path, output_df.schema)

    published_dfs: dict[str, DataFrame] = {}
    for publish_fn, stage_outputs in (
        (publish_boundaries, BOUNDARY_OUTPUTS),
        (publish_census, CENSUS_OUTPUTS),
    ):
        results = run_concurrently(
            inputs.spark, [partial(publish_fn, output) for output in stage_outputs]
        )
        published_dfs.update(
            (output.name, df) for output, df in zip(stage_outputs, results)
        )
    run.mark("complete")
    summary_dfs = [
        published_dfs[output.name].selectExpr(
            f"'{output.name}' AS output",
            "count(*) AS n_rows",
            f"count(DISTINCT {output.level.id}) AS n_ids",
            f"count_if({output.level.id} IS NULL) AS n_unmatched",
        )
        for output in BOUNDARY_OUTPUTS + CENSUS_OUTPUTS
    ]
    return reduce(DataFrame.union, summary_dfs)


def full_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both boundary maps and all three census tables, and return their row and id counts.

    Repeating the call after an interruption resumes the run and skips completed outputs.
    """
    tables = Tables(spark, data_dir)
    outputs = OutputFolder.for_input(spark, data_dir, out_dir, "full_release")
    return publish_release(
        tables, ReleaseRun(outputs, tables.version(*FILE_NAMES, "name_rules"))
    )


def full_release_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_names: Mapping[str, str] | None = None,
    manifest: str | None = None,
) -> DataFrame:
    """Publish the full release from delivered GeoJSON files, shapefiles and workbooks, reporting unreadable files.

    Files are selected by the `manifest` written by `delivery_manifest` if given, otherwise by `file_names` per kind.
    """
    tables = Tables(spark, data_dir)
    outputs = OutputFolder.for_input(
        spark, data_dir, out_dir, "full_release_from_files"
    )
    if manifest:
        file_selector = select_by_manifest(spark.read.parquet(manifest))
        selector_version = Location(spark, manifest).version()
    else:
        file_selector = select_by_name(file_names)
        selector_version = "".join(map(str, sorted((file_names or {}).items())))
    run = ReleaseRun(
        outputs, tables.version("source_files", "name_rules") + selector_version
    )
    return publish_release(
        publish.load_delivery(
            tables, outputs, list(FILE_NAMES), file_selector, run.store_once
        ),
        run,
    )


def is_release_complete(spark: SparkSession, out_dir: str) -> bool:
    """Return whether all five outputs in `out_dir` come from one completed run with no missing file kinds."""
    runs_dir = Location(spark, out_dir) / "_runs"
    absent_kinds_dir = Location(spark, out_dir) / "absent_kinds"
    is_run_complete = any(
        (runs_dir / latest_run / "complete").exists()
        for latest_run in runs_dir.names()[-1:]
    )
    return is_run_complete and (
        not absent_kinds_dir.exists()
        or spark.read.parquet(absent_kinds_dir.path).isEmpty()
    )
