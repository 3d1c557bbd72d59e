"""Helpers for building Spark SQL expressions over nested arrays.

Vertex arithmetic is more readable as SQL than as chained column operators, and takes
one JVM call instead of hundreds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def apply_sql_lambda(value: ColumnOrName, sql_lambda: str) -> Column:
    """Evaluate `value` once and pass it to a SQL lambda such as "ring -> size(ring)"."""
    return F.get(F.call_function("transform", F.array(value), F.expr(sql_lambda)), 0)


def expand_struct(struct: ColumnOrName) -> Column:
    """Expand an expensive struct expression into one column per field, for use in a `select`.

    The struct is evaluated once. With a plain alias, the expression would be inlined into every downstream filter.
    """
    return F.inline_outer(F.array(struct))


def let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let binding that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def array_sum_sql(array_expr: str, zero: str = "0D") -> str:
    """Build SQL that sums an array from left to right."""
    return f"aggregate({array_expr}, {zero}, (so_far, term) -> so_far + term)"


def double(value: float) -> str:
    """Format `value` as a SQL double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"({float(value)!r}D)"
