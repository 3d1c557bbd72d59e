"""Column expressions for text processing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only the ASCII letters A-Z. Several times faster than `translate` on long texts."""
    # Each run either starts with A-Z and is entirely ASCII, or contains no A-Z at all.
    runs = F.regexp_extract_all(text, F.lit(r"[A-Z][\x00-\x7F]*|[^A-Z]+"), 0)
    lowered = F.transform(
        runs,
        lambda run: F.when(F.ascii(run).between(65, 90), F.lower(run)).otherwise(run),
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.array_join(lowered, "")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if array functions reference it per element."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]
