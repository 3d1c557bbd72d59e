"""Apply revisions to the census ward counts and track their version history."""

from pyspark.sql import DataFrame, SparkSession

from geocensus.levels import WARD
from geocensus.operators.cleaning import normalize_labels
from geocensus.operators.ordering import ordered_scan, split_by_time
from geocensus.plans.census import COUNT_COLUMNS, PLACE_KEY, get_latest_places
from geocensus.rules import NameRules
from geocensus.sources.keyed_table import KeyedTable
from geocensus.sources.tables import InputSource, Tables
from geocensus.storage import OutputFolder

REVISION_ORDER = ("issued_at", "revision_id")

_REJECTION_REASON_SQL = """CASE WHEN city IS NULL OR district IS NULL OR ward IS NULL THEN 'no_label'
                           WHEN withdrawn THEN NULL
                           WHEN total IS NULL THEN 'no_total'
                           WHEN least(total, urban, rural) < 0 THEN 'negative' END"""


def get_valid_revisions(revisions_df: DataFrame, rules: NameRules) -> DataFrame:
    """Return fully labelled revisions that are withdrawals or have valid counts, as normalized place records."""
    return normalize_labels(
        revisions_df.filter(f"{_REJECTION_REASON_SQL} IS NULL"), WARD, rules
    ).selectExpr(
        *PLACE_KEY,
        *(f"coalesce({name}, 0) AS {name}" for name in COUNT_COLUMNS),
        *REVISION_ORDER,
        "coalesce(withdrawn, false) AS withdrawn",
    )


def get_baseline_places(inputs: InputSource) -> DataFrame:
    """Return the census places in the schema of `get_valid_revisions`, versioned to sort before any revision."""
    return get_latest_places(inputs).selectExpr(
        *PLACE_KEY,
        *COUNT_COLUMNS,
        "timestamp(NULL) AS issued_at",
        "bigint(NULL) AS revision_id",
        "false AS withdrawn",
    )


def merge_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert revisions in batches into a persisted table of ward counts, and quarantine invalid ones.

    Withdrawals are retained as tombstones so that a late-arriving older revision cannot undo them.
    """
    tables = Tables(spark, data_dir)
    outputs = OutputFolder.for_state(spark, out_dir, "merge_revisions")
    baseline_df = get_baseline_places(tables)
    revisions_df = tables.read("census_revisions")
    target_table = KeyedTable(
        outputs.claim("revised_places"),
        dict(baseline_df.dtypes),
        PLACE_KEY,
        REVISION_ORDER,
    )
    target_table.upsert(baseline_df)
    for batch_df in split_by_time(revisions_df, "received_at"):
        target_table.upsert(get_valid_revisions(batch_df, tables.rules))
    invalid_df = revisions_df.selectExpr(
        "*", f"{_REJECTION_REASON_SQL} AS reason"
    ).filter("reason IS NOT NULL")
    outputs.write_table(invalid_df.distinct(), "quarantined_revisions")
    return (
        target_table.compact()
        .filter("NOT withdrawn")
        .select(*PLACE_KEY, *COUNT_COLUMNS, "revision_id")
    )


def revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each place's revisions as SCD Type 2 history, with version number, validity period and change in total."""
    tables = Tables(spark, data_dir)
    revisions_df = (
        get_valid_revisions(tables.read("census_revisions"), tables.rules)
        .selectExpr(
            *PLACE_KEY,
            *REVISION_ORDER,
            "withdrawn",
            "if(withdrawn, NULL, total) AS total",
        )
        .distinct()
    )
    history_df = ordered_scan(
        revisions_df,
        PLACE_KEY,
        REVISION_ORDER,
        {"n_earlier": "1L"},
        ["issued_at", "total"],
    ).selectExpr(
        "revision_id",
        *PLACE_KEY,
        "n_earlier + 1 AS version",
        "issued_at AS valid_from",
        "next.issued_at AS valid_to",
        "withdrawn",
        "total",
        "total - previous.total AS total_change",
    )
    outputs = OutputFolder.for_input(spark, data_dir, out_dir, "revision_history")
    return outputs.write_table(history_df, "revision_history")
