"""Read and write RFC 4180 CSV, preserving whitespace, line breaks and the distinction between null and empty strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

# The reader converts an unquoted empty field to this sentinel, and the sentinel to null. With the
# default `nullValue` (the empty string), a quoted empty field would become null as well.
_NULL_PLACEHOLDER = chr(0xFFFF) + "null"


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files with headers. Nulls become empty fields and empty strings are quoted."""
    rows.write.csv(
        path,
        mode,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`, failing on a header mismatch or a malformed record."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        nullValue=_NULL_PLACEHOLDER,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS
    )
