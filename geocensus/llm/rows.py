"""Join filter decisions computed on narrow projections back to the full document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.llm.text import null_to_empty
from geocensus.operators.grouping import broadcast_if_small


def row_key() -> Column:
    """Build the `row_key` join key: a struct of the document id and a hash of its text.

    The key is never null and distinguishes different texts with the same id, so joins on it neither drop
    nor mismatch rows with null or duplicate ids.
    """
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(null_to_empty("text"))
    return F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias(
        "row_key"
    )


def select_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the full rows of `docs` marked as kept in `decisions` (`row_key`, `kept`; one per input row).

    Rows with the same id and text are deduplicated. Texts are not shuffled when few rows are dropped.
    """
    key_counts = decisions.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    dropped_or_duplicate_keys = broadcast_if_small(
        key_counts.filter("NOT kept OR n_rows > 1").drop("n_rows")
    )
    keyed_docs = docs.select(row_key(), F.struct("*").alias("whole"))
    kept_docs = keyed_docs.join(dropped_or_duplicate_keys, "row_key", "left_anti")
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        canonical_row = F.min_by("whole", F.xxhash64(F.to_json("whole"))).alias("whole")
        kept_docs = kept_docs.unionByName(
            keyed_docs.join(duplicate_keys, "row_key", "left_semi")
            .groupBy("row_key")
            .agg(canonical_row)
        )
    return kept_docs.select("whole.*")
