"""Command-line interface for listing jobs, importing raw files and running a job."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from geocensus.jobs import get_jobs, writes_output
from geocensus.session import build_session
from geocensus.sources.files import MAX_ROW_BYTES, read_files
from geocensus.sources.tables import SCHEMAS, Tables, to_ddl
from geocensus.storage import Location, OutputFolder
from geocensus.vietnam import VIETNAM_2019_RULES


def import_files(
    spark: SparkSession,
    files_dir: str,
    data_dir: str,
    max_row_bytes: int = MAX_ROW_BYTES,
) -> None:
    """Ingest `files_dir` into the source_files table, and seed name_rules with the Vietnamese rules if it is missing.

    Files over `max_row_bytes` are recorded without their content. Jobs read them in place, so do not move them.
    """
    output_folder = OutputFolder(Location(spark, data_dir))
    output_folder.write_table(
        read_files(spark, files_dir, max_row_bytes), "source_files.parquet"
    )
    if not Tables(spark, data_dir).location("name_rules").exists():
        rules_df = spark.createDataFrame(
            list(VIETNAM_2019_RULES.rules), to_ddl(SCHEMAS["name_rules"])
        )
        output_folder.write_table(rules_df.repartition(1), "name_rules.parquet")


def run_job(
    spark: SparkSession, name: str, data_dir: str, out_dir: str | None, **options
) -> None:
    """Run a job and show its first rows. If `out_dir` is set, write the full result there as `<name>_result`."""
    job = get_jobs()[name]
    result_df = (
        job(spark, data_dir, out_dir, **options)
        if writes_output(job)
        else job(spark, data_dir)
    )
    if out_dir:
        result_df = OutputFolder(Location(spark, out_dir)).write_table(
            result_df, f"{name}_result"
        )
    result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="geocensus",
        description="Join census reports to administrative boundaries.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    import_parser = subparsers.add_parser(
        "import", help="turn a folder of raw files into input tables"
    )
    import_parser.add_argument(
        "--files",
        required=True,
        help="folder with GeoJSON files, shapefiles and workbooks",
    )
    import_parser.add_argument(
        "--data", required=True, help="folder for the input tables"
    )
    import_parser.add_argument(
        "--max-row-bytes",
        type=int,
        default=MAX_ROW_BYTES,
        help="larger files are read in place",
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=sorted(get_jobs()), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument("--out", help="folder for outputs and saved progress")
    run_parser.add_argument(
        "--file-name",
        nargs=2,
        action="append",
        metavar=("KIND", "NAME"),
        help="a kind's file name",
    )
    run_parser.add_argument(
        "--manifest", help="take delivered files from this output of delivery_manifest"
    )
    run_parser.add_argument(
        "--zooms", nargs="+", type=int, help="zoom levels of vector or image tiles"
    )
    run_parser.add_argument(
        "--batch-bytes",
        type=int,
        help="most bytes of input files in one batch of a stream",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        print(
            "\n".join(
                f"{name:31} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in get_jobs().items()
            )
        )
    elif args.command == "import":
        import_files(build_session(), args.files, args.data, args.max_row_bytes)
    else:
        job_options = {
            name: getattr(args, name) for name in ("manifest", "zooms", "batch_bytes")
        }
        job_options["file_names"] = dict(args.file_name or ())
        job_options = {name: value for name, value in job_options.items() if value}
        if (
            unsupported := job_options.keys()
            - inspect.signature(get_jobs()[args.job]).parameters.keys()
        ):
            parser.error(f"{args.job} takes no {', '.join(sorted(unsupported))}")
        run_job(build_session(), args.job, args.data, args.out, **job_options)
