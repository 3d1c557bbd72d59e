"""Allow or block URLs by rule, falling back to character n-gram models trained on the rule-labeled URLs."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocensus.llm.calibration import fit_logistic_regression, predict_probability
from geocensus.llm.text import lower_ascii, null_to_empty
from geocensus.operators.grouping import null_safe_join
from geocensus.storage import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
NGRAM_ORDER = 4
MAX_FREQUENT_NGRAMS = 200_000

_BEGIN, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_CALIBRATION_SHARE = 5
# Log ratios are summed as integer multiples of this unit, so the sum does not depend on row order.
_FIXED_POINT_UNIT = 1e-6


class UrlRule(NamedTuple):
    """A verdict for URLs on a lowercase `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def match_url_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `rule` (host and path) and `verdict` of the longest matching rule, or null. The first wins ties."""
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, no_match)


def _join_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add the `rule` and `verdict` of the longest matching row in a rules table, or nulls if none matches.

    Each URL is exploded into its domain suffixes, then into one path prefix per rule path length of that
    domain. The equi-join therefore produces only matching rules, however many rules a host has.
    """
    cleaned_df = rules_df.select(
        lower_ascii(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    valid_df = cleaned_df.filter(F.isnotnull("host") & F.col("verdict").isin(*VERDICTS))
    lookup_df = materialize(valid_df.groupBy("host", "path").agg(_strictest_verdict()))
    path_lengths_df = lookup_df.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )

    n_labels = F.size(F.split("host", r"\."))
    depths = F.sequence(
        F.lit(1),
        F.least(n_labels, F.lit(lookup_df.agg(F.max(n_labels)).first()[0] or 1)),
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    domains_df = (
        urls_df.select("url_key", "host", "path")
        .distinct()
        .withColumn("host", F.explode(domains))
    )
    candidates_df = null_safe_join(domains_df, path_lengths_df, ["host"]).withColumn(
        "length", F.explode("lengths")
    )
    prefixes_df = candidates_df.filter("length <= length(path)").select(
        "url_key", "host", F.left("path", "length").alias("path")
    )

    rule = F.concat("host", "path")
    longest_match = F.max(
        F.struct(F.length(rule), "verdict", rule.alias("rule"))
    ).alias("match")
    matches_df = (
        null_safe_join(prefixes_df, lookup_df, ["host", "path"])
        .groupBy("url_key")
        .agg(longest_match)
    )
    return null_safe_join(
        urls_df,
        matches_df.select("url_key", "match.rule", "match.verdict"),
        ["url_key"],
        "left",
    )


def _strictest_verdict() -> Column:
    """Aggregate verdicts with the precedence block > allow > null."""
    return F.max("verdict").alias("verdict")


def _url_and_key_columns() -> list[Column]:
    """Return the normalized `url` used as model input and `url_key`, a hash of the original URL."""
    url = null_to_empty("url")
    return [lower_ascii(url).alias("url"), F.unhex(F.md5(url)).alias("url_key")]


def _char_ngrams(url: Column, order: int) -> Column:
    """Explode a URL into n-grams: each character, and the end marker, with the `order` preceding characters."""
    padded = F.concat(F.lit(_BEGIN * order), url, F.lit(_END))
    return F.explode_outer(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    )


def _ngram_log_ratios(ngram_counts_df: DataFrame, order: int) -> DataFrame:
    """Compute, per `gram`, the log `ratio` of its last character's probability under the allow and block models.

    Each order is interpolated with the next lower one using Witten-Bell smoothing. Contexts unseen by
    a model are skipped, so the effective order varies by position.
    """
    lengths = F.explode(F.sequence(F.lit(1), F.lit(order + 1))).alias("length")
    suffixes_df = ngram_counts_df.select("*", lengths).withColumn(
        "ending", F.right("gram", "length")
    )
    counts_df = suffixes_df.groupBy("ending").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )
    counts_df = counts_df.withColumn(
        "context", F.left("ending", F.length("ending") - 1)
    )
    contexts_df = counts_df.groupBy("context").agg(
        *(F.sum(verdict).alias(f"{verdict}_seen") for verdict in VERDICTS),
        *(
            F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
            for verdict in VERDICTS
        ),
    )
    level = F.struct(
        *(
            f"{verdict}{suffix}"
            for verdict in VERDICTS
            for suffix in ("", "_seen", "_kinds")
        )
    )
    levels_df = null_safe_join(counts_df, contexts_df, ["context"]).select(
        "ending", level.alias("level")
    )

    def log_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            n_tokens = level[f"{verdict}_seen"]
            n_types = level[f"{verdict}_kinds"]
            return F.when(
                n_tokens > 0,
                (level[verdict] + n_types * lower_order_prob) / (n_tokens + n_types),
            ).otherwise(lower_order_prob)

        return F.log(
            F.aggregate("levels.level", F.lit(_UNSEEN_PROBABILITY), interpolate)
        )

    ratio = F.round(
        (log_probability(ALLOW) - log_probability(BLOCK)) / _FIXED_POINT_UNIT
    ).cast("long")
    return (
        suffixes_df.select("gram", "n_uses", "length", "ending")
        .join(levels_df, "ending")
        .groupBy("gram", "n_uses")
        .agg(F.sort_array(F.collect_list(F.struct("length", "level"))).alias("levels"))
        .select("gram", "n_uses", ratio.alias("ratio"))
    )


def _mean_log_ratios(
    urls_df: DataFrame, ratios_df: DataFrame, order: int, frequency_threshold: float
) -> DataFrame:
    """Compute the mean per-character `log_ratio` for each `url_key`.

    The few n-grams occurring more than `frequency_threshold` times use a broadcast join. Only the rest
    are shuffled, which avoids skew from hot keys.
    """
    is_frequent = F.col("n_uses") > frequency_threshold
    frequent_df, rare_df = (
        ratios_df.filter(condition).drop("n_uses")
        for condition in (is_frequent, ~is_frequent)
    )
    joined_df = urls_df.select(
        "url_key", _char_ngrams(F.col("url"), order).alias("gram")
    ).join(F.broadcast(frequent_df), "gram", "left")
    terms_df = joined_df.filter("ratio IS NOT NULL").unionByName(
        joined_df.filter("ratio IS NULL").drop("ratio").join(rare_df, "gram")
    )
    return terms_df.groupBy("url_key").agg(
        (F.sum("ratio") * _FIXED_POINT_UNIT / F.count("*")).alias("log_ratio")
    )


def _score_urls(urls_df: DataFrame, order: int, frequent_grams: int) -> DataFrame:
    """Return `url_key`, `log_ratio` and `allow_probability` for distinct (`url_key`, `url`, nullable `verdict`) rows."""
    is_calibration = F.crc32("url") % _CALIBRATION_SHARE == 0
    urls_df = materialize(urls_df.withColumn("calibrates", is_calibration))
    ngrams_df = urls_df.select(
        F.when(~F.col("calibrates"), F.col("verdict")).alias("taught"),
        _char_ngrams(F.col("url"), order),
    )
    label_counts = [
        F.count_if(F.col("taught") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    counts_df = materialize(
        ngrams_df.toDF("taught", "gram")
        .groupBy("gram")
        .agg(F.count("*").alias("n_uses"), *label_counts)
    )
    n_ngrams, *label_totals = counts_df.agg(*map(F.sum, ("n_uses", *VERDICTS))).first()
    if not all(label_totals):
        return urls_df.select(
            "url_key",
            F.lit(0.0).alias("log_ratio"),
            F.lit(0.5).alias("allow_probability"),
        )

    means_df = _mean_log_ratios(
        urls_df,
        materialize(_ngram_log_ratios(counts_df, order)),
        order,
        n_ngrams / frequent_grams,
    )
    scored_df = materialize(urls_df.drop("url").join(means_df, "url_key"))
    # Smoothing keeps mean log ratios within a few hundred, which bounds the number of bins collected.
    bins = scored_df.filter("calibrates AND verdict IS NOT NULL").groupBy(
        F.round("log_ratio", 2)
    )
    bin_counts = bins.agg(
        *(F.count_if(F.col("verdict") == verdict) for verdict in VERDICTS)
    ).collect()
    log_ratio, n_allowed, n_blocked = (
        np.array(sorted(bin_counts), float).reshape(-1, 3).T
    )
    weights = (
        fit_logistic_regression(log_ratio, n_allowed, n_blocked)
        if n_allowed.any() and n_blocked.any()
        else [0.0, 1.0]
    )
    return scored_df.select(
        "url_key",
        "log_ratio",
        predict_probability(weights, [F.col("log_ratio")]).alias("allow_probability"),
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    min_allow_probability: float = 0.5,
    order: int = NGRAM_ORDER,
    frequent_grams: int = MAX_FREQUENT_NGRAMS,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Classify each (`page_id`, `url`) row as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` and `allow_probability`.

    The longest matching rule sets the verdict. The distinct rule-labeled URLs train two Markov models, one
    for allowed and one for blocked URLs, with contexts of up to `order` characters; a fifth is held out to
    calibrate the per-character log-likelihood ratio. Unmatched URLs are allowed if the calibrated probability
    is at least `min_allow_probability`. At most `frequent_grams` model rows are broadcast.

    Pass a small set of `rules` as a list. A DataFrame with the `UrlRule` columns can be any size; in that case
    block wins ties on rule length, a null path is treated as empty, and rows missing a host or verdict are ignored.
    `examples` (`url`, `verdict`) are additional training data and never act as rules.
    A URL labeled both allowed and blocked is treated as blocked for training.

    A null URL is treated as empty. Without `://`, host and path are empty and the models score the text as is.
    If either model has no training data, every probability is 0.5. URLs are not truncated. Each input row
    produces one output row, even with a null or duplicate id, and empty input produces empty output.
    Other columns are ignored, regardless of their names.
    """
    url = null_to_empty("url")
    parsed_df = pages_df.select(
        "page_id",
        *_url_and_key_columns(),
        lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    if isinstance(rules, DataFrame):
        with_rules_df = materialize(_join_rules(parsed_df, rules))
    else:
        matched_df = parsed_df.withColumn(
            "match", match_url_rule(F.col("host"), F.col("path"), rules)
        )
        with_rules_df = matched_df.select(*parsed_df.columns, "match.*")
    urls_df = with_rules_df.select("url_key", "url", "verdict")
    if examples is not None:
        labeled_df = examples.select(*_url_and_key_columns(), "verdict").filter(
            F.col("verdict").isin(*VERDICTS)
        )
        urls_df = (
            urls_df.unionByName(labeled_df)
            .groupBy("url_key", "url")
            .agg(_strictest_verdict())
        )
    scores_df = _score_urls(urls_df.distinct(), order, frequent_grams)
    predicted_verdict = F.when(
        F.col("allow_probability") >= min_allow_probability, ALLOW
    ).otherwise(BLOCK)
    verdict = F.coalesce("verdict", predicted_verdict).alias("verdict")
    scored_df = null_safe_join(with_rules_df, scores_df, ["url_key"])
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict, "log_ratio", "allow_probability"
    )
