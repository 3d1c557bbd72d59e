"""Look up the few rules of a large table that apply to each label, using joins instead of testing every rule.

Rules have `rule_no`, `pattern` and `replacement`. Neither the rules nor the labels have to fit on one machine.
"""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.functions.formulas import expand_struct
from geocensus.functions.names import trim_whitespace
from geocensus.operators.grouping import null_safe_join, get_latest_records
from geocensus.operators.ordering import ordered_scan
from geocensus.storage import materialize, store

# A pattern is indexed by one of its n-grams, using the largest of these widths that fits.
_ANCHOR_WIDTHS = (0, 1, 2, 4, 8, 16)
# The few labels that need more rules than this are run through a whole chunk of rules in each later iteration.
_SINGLE_RULE_STEPS = 2
_RULES_PER_CHUNK = 4_096


def _distinct_ngrams(text_col: str, width: int) -> Column:
    """Return the distinct substrings of length `width`. Unlike `substring`, this runs in linear time on long texts."""
    if not width:
        return F.array(F.lit(""))
    return F.array_distinct(
        F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{width}}}))."), 1)
    )


class SubstringIndex:
    """Inverted index of rules by `anchor`, the n-gram of each pattern that the fewest other patterns share.

    A text can contain a pattern only if it contains its anchor. A label therefore has roughly as many candidate rules
    as characters, regardless of the total rule count, and a title that prefixes every pattern adds no candidates.
    """

    def __init__(self, rules: DataFrame):
        ngrams_by_width = [
            F.when(F.length("pattern") >= width, _distinct_ngrams("pattern", width))
            for width in _ANCHOR_WIDTHS[::-1]
        ]
        ngrams = rules.select(
            "rule_no", F.explode_outer(F.coalesce(*ngrams_by_width)).alias("anchor")
        )
        ngram_counts = null_safe_join(
            ngrams, ngrams.groupBy("anchor").count(), ["anchor"]
        )
        anchors = ngram_counts.groupBy("rule_no").agg(
            F.expr("min(struct(count, anchor)).anchor AS anchor")
        )
        self._rules = store(
            rules.select("rule_no", "pattern", "replacement").join(anchors, "rule_no")
        )
        self._widths = self._rules.agg(F.collect_set(F.length("anchor"))).first()[
            0
        ] or [0]

    def candidates(self, texts: DataFrame) -> DataFrame:
        """Join each row to the rules whose anchor occurs in its `text`."""
        keyed_texts = texts.withColumn("text_key", F.xxhash64("text"))
        # Key the n-grams by a hash of their text, so a long text is not copied into every exploded row.
        ngrams = F.explode_outer(
            F.concat(*(_distinct_ngrams("text", width) for width in self._widths))
        ).alias("anchor")
        candidate_rules = (
            keyed_texts.select("text_key", "text")
            .distinct()
            .select("text_key", ngrams)
            .join(self._rules, "anchor")
        )
        return keyed_texts.join(candidate_rules, "text_key").drop("text_key", "anchor")

    def corrections(self, labels: DataFrame) -> DataFrame:
        """Return each distinct `label` that a rule applies to, with its `corrected` text and the `rule_nos` applied.

        The result matches `replace_substrings`: each rule is applied once, in order, to the output of the earlier
        ones. An iteration advances each label to its next matching rule, skipping those that cannot apply. Even a
        chain through every rule needs only one iteration per few thousand rules.
        """
        active_df = labels.select("label").dropna().distinct()
        active_df = active_df.selectExpr(
            "label", "label AS text", "cast(array() AS array<long>) AS rule_nos"
        )
        iteration_dfs = []
        while not iteration_dfs or not active_df.isEmpty():
            next_matches = (
                self.candidates(active_df)
                .filter(
                    "contains(text, pattern) AND coalesce(rule_no > try_element_at(rule_nos, -1), true)"
                )
                .groupBy("label", "text", "rule_nos")
                .agg(F.expr("min(struct(rule_no, pattern, replacement)) AS next"))
            )
            if len(iteration_dfs) < _SINGLE_RULE_STEPS:
                active_df = store(
                    _apply_rules(next_matches.withColumn("rules", F.array("next")))
                )
            elif (next_matches := materialize(next_matches)).isEmpty():
                break
            else:
                active_df = store(_apply_rules(self._with_stretch(next_matches)))
            iteration_dfs.append(active_df)
        final_df = get_latest_records(
            reduce(DataFrame.union, iteration_dfs), ["label"], ["size(rule_nos)"]
        )
        return final_df.withColumnRenamed("text", "corrected")

    @cached_property
    def _stretches(self) -> DataFrame:
        numbered_rules = ordered_scan(self._rules, [], ["rule_no"], {"n_before": "1L"})
        chunks = numbered_rules.groupBy(
            F.expr(f"n_before DIV {_RULES_PER_CHUNK} AS stretch")
        )
        return store(
            chunks.agg(
                F.expr(
                    "sort_array(collect_list(struct(rule_no, pattern, replacement))) AS rules"
                )
            )
        )

    def _with_stretch(self, labels: DataFrame) -> DataFrame:
        """Add the `rules` of the chunk (`stretch`) that contains each label's `next` rule."""
        chunk_lookup = self._stretches.selectExpr(
            "explode(rules.rule_no) AS rule_no", "stretch"
        )
        labels_with_chunk = labels.withColumn("rule_no", F.col("next.rule_no")).join(
            chunk_lookup, "rule_no"
        )
        return labels_with_chunk.join(self._stretches, "stretch")


def _apply_rules(labels: DataFrame) -> DataFrame:
    """Apply each row's `rules` to its `text` in order, starting from the `next` rule."""
    merge_sql = """(state, rule) -> if(rule.rule_no < next.rule_no OR NOT contains(state.text, rule.pattern), state, struct(
                  replace(state.text, rule.pattern, rule.replacement) AS text,
                  array_append(state.applied, rule.rule_no) AS applied))"""
    final_state = expand_struct(
        F.expr(
            f"aggregate(rules, struct(text, cast(array() AS array<long>) AS applied), {merge_sql})"
        )
    )
    return labels.select("label", "rule_nos", final_state).selectExpr(
        "label", "text", "rule_nos || applied AS rule_nos"
    )


def title_splits(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Split each distinct `label` whose lowercased prefix matches a rule into `title` and `bare`, using the first such rule."""
    first_rules = get_latest_records(
        rules.select("rule_no", "pattern", "replacement"), ["pattern"], ["~rule_no"]
    )
    # n distinct lengths require at least n * n / 2 pattern characters, so the collected list is small.
    pattern_lengths = F.lit(
        sorted(rules.agg(F.collect_set(F.length("pattern"))).first()[0])
    ).cast("array<int>")
    prefixes = (
        labels.select("label")
        .distinct()
        .withColumn(
            "n", F.explode(F.filter(pattern_lengths, lambda n: n <= F.length("label")))
        )
        .withColumn("pattern", F.expr("lower(left(label, n))"))
    )
    matches = get_latest_records(
        prefixes.join(first_rules, "pattern"), ["label"], ["~rule_no"]
    )
    bare_name = trim_whitespace(F.expr("substring(label, n + 1)"))
    return matches.select(
        "label", bare_name.alias("bare"), F.col("replacement").alias("title")
    )
