"""Find license text in documents by diagonal voting.

A word k-gram at position i of a document and j of a template votes for the diagonal i - j. An exact
copy puts all its votes on one diagonal, and each inserted or deleted word shifts the rest to an adjacent
one (Wilbur and Lipman, "Rapid similarity searches of nucleic acid and protein data banks", 1983).
"""

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geocensus.llm.license_texts import TEMPLATES, LicenseTemplate
from geocensus.llm.rows import row_key
from geocensus.llm.text import lower_ascii, evaluate_once, null_to_empty
from geocensus.storage import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
VOTE_WORDS = 4

# Encode each distinct template word as one character so that `levenshtein` gives a word-level edit distance.
_FIRST_WORD_CODE_POINT = 0x10000
_UNKNOWN_WORD = "?"


class LicenseScanResult(NamedTuple):
    """The result of `scan_licenses`."""

    documents: DataFrame
    spans: DataFrame


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a literal embedded in the query plan, which is small enough to broadcast."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return F.broadcast(spark.range(1, numPartitions=1).select(F.inline(parsed)))


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the template table, the k-gram position table, and the number of words hashed for the join key."""
    template_rows, position_rows = [], []
    for template_id, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        if not words:
            raise ValueError(f"A template of {template.label} has no words")
        encoded = "".join(
            chr(_FIRST_WORD_CODE_POINT + words.index(word)) for word in words
        )
        max_edits = int(round((1 - template.min_score) * len(words), 6))
        template_rows.append(
            {
                "template": template_id,
                "label": template.label,
                "wording": encoded,
                "max_edits": max_edits,
            }
        )
        gram_size = min(VOTE_WORDS, len(words))
        position_rows += [
            {
                "template": template_id,
                "offset": i,
                "gram": words[i : i + gram_size],
                "letters": encoded[i : i + gram_size],
            }
            for i in range(len(words) - gram_size + 1)
        ]
    return (
        _create_literal_df(
            spark,
            template_rows,
            "template int, label string, wording string, max_edits int",
        ),
        _create_literal_df(
            spark,
            position_rows,
            "template int, offset int, gram array<string>, letters string",
        ),
        min((len(row["gram"]) for row in position_rows), default=VOTE_WORDS),
    )


def _find_kgram_hits(docs: DataFrame, positions: DataFrame, k: int) -> DataFrame:
    """Return the template positions matching at each `word`, plus one row per document (word -1) carrying `n_words`."""
    words = F.regexp_extract_all(
        lower_ascii(null_to_empty("text")), F.lit(WORD_PATTERN), 0
    )
    # Prepend an empty sentinel word that never matches, so each document emits exactly one row for its word count.
    tokenized = docs.select(
        row_key(), F.concat(F.array(F.lit("")), words).alias("words")
    )
    exploded = tokenized.select(
        "*", F.posexplode_outer("words").alias("place", "first")
    )
    start = F.col("place") + 1
    hash_matches = F.xxhash64(F.slice("words", start, k)) == F.xxhash64(
        F.slice("gram", 1, k)
    )
    words_match = F.slice("words", start, F.size("gram")) == F.col("gram")
    hits = exploded.join(positions, hash_matches & words_match, "left").filter(
        "template IS NOT NULL OR place = 0"
    )
    return hits.selectExpr(
        "row_key",
        "bigint(size(words) - 1) AS n_words",
        "bigint(place - 1) AS word",
        "template",
        "offset",
        "letters",
    )


def _verify_spans(hits: DataFrame, templates: DataFrame) -> DataFrame:
    group_keys = ["row_key", "template"]
    vote = F.struct("word", "letters")
    by_diagonal = hits.groupBy(
        *group_keys, (F.col("word") - F.col("offset")).alias("diagonal")
    )
    # Aggregate votes before repartitioning, so duplicate rows are collapsed before they reach a single task.
    diagonals = (
        by_diagonal.agg(F.collect_set(vote).alias("votes"))
        .repartition("row_key")
        .join(templates, "template")
    )

    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) > F.col("max_edits")
    bands = (
        diagonals.withColumn("is_apart", starts_new_band)
        .withColumn("band", F.count_if("is_apart").over(diagonal_window))
        .groupBy(*group_keys, "band", "label", "wording", "max_edits")
        .agg(
            F.sort_array(F.collect_list(F.struct("diagonal", "votes"))).alias(
                "diagonals"
            )
        )
    )
    # Repeated phrases in a template produce spurious votes that can chain two copies into one band, so
    # each diagonal with a locally maximal vote count is verified with only its neighboring diagonals.
    candidates = bands.select("*", F.posexplode("diagonals").alias("rank", "peak"))
    max_edits = F.col("max_edits")
    nearby_by_rank = F.slice(
        "diagonals",
        F.greatest(F.col("rank") - max_edits, F.lit(0)) + 1,
        2 * max_edits + 1,
    )
    neighbors = F.filter(
        nearby_by_rank,
        lambda other: F.abs(other["diagonal"] - F.col("peak.diagonal")) <= max_edits,
    )
    peaks = candidates.withColumn("near", neighbors["votes"])
    peaks = peaks.filter(
        F.forall("near", lambda votes: F.size(votes) <= F.size("peak.votes"))
    )
    merged = peaks.withColumn(
        "votes", F.sort_array(F.array_distinct(F.flatten("near")))
    )

    def encode_span(votes):
        def fit_to_next_vote(current, i):
            n_words = F.coalesce(
                F.get(votes, i + 1)["word"] - current["word"],
                F.length(current["letters"]),
            )
            return F.rpad(current["letters"], n_words.cast("int"), _UNKNOWN_WORD)

        return F.concat_ws("", F.transform(votes, fit_to_next_vote))

    last_vote = F.element_at("votes", -1)
    scored = merged.withColumn(
        "n_edits", F.levenshtein(evaluate_once(F.col("votes"), encode_span), "wording")
    )
    return scored.filter("n_edits <= max_edits").select(
        *group_keys,
        "label",
        F.col("votes")[0]["word"].alias("start_word"),
        (last_vote["word"] + F.length(last_vote["letters"])).alias("end_word"),
        (1 - F.col("n_edits") / F.length("wording")).alias("score"),
        (max_edits > 0).alias("is_notice"),
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep the top-scoring of overlapping notices, such as those of related licenses, and all exact phrase matches."""
    span_window = Window.partitionBy("row_key", "is_notice").orderBy(
        "start_word", "end_word", "template"
    )
    max_previous_end = F.max("end_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    midpoint = (F.col("start_word") + F.col("end_word")) / 2
    return (
        spans.distinct()
        .withColumn("is_new", midpoint >= max_previous_end)
        .withColumn("passage", F.count_if("is_new").over(span_window))
        .withColumn(
            "best",
            F.max("score").over(Window.partitionBy("row_key", "is_notice", "passage")),
        )
        .filter("score = best")
        .select(
            "row_key.doc_id",
            "template",
            "label",
            "start_word",
            "end_word",
            "score",
            "row_key",
        )
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> LicenseScanResult:
    """Find all spans that match a license template, in a single pass that shuffles only the k-gram hits.

    Words are matches of `WORD_PATTERN` after ASCII lowercasing. All k-grams of the full text are joined by hash, where
    k is the shortest template's length, capped at `VOTE_WORDS`. A hit votes only if the template's next `VOTE_WORDS`
    words match exactly. A span's score is one minus its word-level edit distance divided by the template length.

    `documents` has the `doc_id`, `n_words` and `row_key` of each row. `spans` has `doc_id`, `template` (its
    index), `label`, `start_word` (zero-based), `end_word` (exclusive), `score` and `row_key`.

    Null text has no words. Null ids are preserved, spans from duplicate rows are deduplicated,
    overlapping notices with tied scores are all kept, and empty input yields empty output.
    Other columns are ignored, regardless of name.
    """
    templates_df, positions_df, k = _build_template_index(docs.sparkSession, templates)
    hits = materialize(_find_kgram_hits(docs, positions_df, k))
    documents = hits.filter("word < 0").select("row_key.doc_id", "n_words", "row_key")
    return LicenseScanResult(
        documents,
        _resolve_overlapping_spans(
            _verify_spans(hits.filter("word >= 0"), templates_df)
        ),
    )
