import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from geocensus.llm import queries
from geocensus.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.corpus import make_df, sort_rows, read_table_rows, collect_sorted_tuples

# All URLs in this file are synthetic test data.
CASES = [
    (
        "https://WWW.Example.com/en/A?x#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", BLOCK),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("x://net/fr/" + "é" * 100_000, "net", "/fr/" + "é" * 100_000, "net/fr/", BLOCK),
    ("http://example.com?u=http://a.net/es/", "example.com", "", None, None),
    ("http://É.com:80/\n", "É.com:80", "/\n", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]
RULES = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "b.test", "/")]


def pages(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string())


def make_rules_df(spark, rules):
    rules_df = spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )
    return rules_df.selectExpr("*", "'extra' AS url_key", "'extra' AS rule")


def make_urls(good_host, bad_host, seed):
    rng = random.Random(seed)
    good_words = ["news", "science", "library", "history"]
    bad_words = ["casino777", "free_x", "win$$", "p1lls"]
    host_vocabs = [(good_host, good_words), (bad_host, bad_words)]
    return [
        [f"http://{host}/{'/'.join(rng.choices(words, k=4))}" for _ in range(100)]
        for host, words in host_vocabs
    ]


def log_likelihood(url, examples, order):
    def ngrams_by_position(text):
        padded = "\x02" * order + text + "\x03"
        return [
            [(padded[pos - k : pos], padded[pos]) for k in range(order + 1)]
            for pos in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        pair
        for example in examples
        for ngrams in ngrams_by_position(example)
        for pair in ngrams
    ):
        counts_by_context[context][character] += 1
    total = 0.0
    for ngrams in ngrams_by_position(url):
        probability = 1 / 256
        for context, character in ngrams:
            if counts := counts_by_context[context]:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total / (len(url) + 1)


@pytest.mark.parametrize("as_table", [False, True])
def test_rules_on_edge_case_urls_with_null_and_duplicate_ids(spark, as_table):
    ids = [None, None, 1, 1, *range(2, len(CASES) - 2)]
    rules = make_rules_df(spark, queries.URL_RULES) if as_table else queries.URL_RULES
    classified = classify_urls(
        pages(spark, [(i, case[0]) for i, case in zip(ids, CASES)] * 2), rules
    )
    actual = classified.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert collect_sorted_tuples(actual, "*") == sort_rows(
        [(i, *case[1:]) for i, case in zip(ids, CASES)] * 2
    )
    assert set(collect_sorted_tuples(classified, "verdict")) == {(ALLOW,), (BLOCK,)}


def test_large_rule_table_with_dirty_rows_and_host_skew(spark, as_if_large):
    bulk_rules = spark.range(200_000).selectExpr(
        "'block' AS verdict", "'a.test' AS host", "concat('/', 2 * id, '/') AS path"
    )
    dirty_rules = [
        (ALLOW, "A.test", None),
        (ALLOW, "a.test", "/4/"),
        (None, "a.test", "/1/"),
        (BLOCK, None, "/3/"),
    ]
    rules = bulk_rules.union(
        make_rules_df(spark, dirty_rules).select(*bulk_rules.columns)
    )
    classified = classify_urls(
        pages(spark, [(i, f"http://www.a.test/{i}/x") for i in range(300)]), rules
    )
    expected = [
        (i, "a.test", ALLOW) if i % 2 else (i, f"a.test/{i}/", BLOCK)
        for i in range(300)
    ]
    assert collect_sorted_tuples(classified, "page_id", "rule", "verdict") == sort_rows(
        expected
    )


def test_trains_on_labeled_examples_without_rules(spark):
    (good_urls, bad_urls), unseen_urls = make_urls("c.test", "c.test", 0), make_urls(
        "d.test", "d.test", 1
    )
    labeled_rows = [
        *((url, ALLOW) for url in [*good_urls, bad_urls[0]]),
        *((url, BLOCK) for url in bad_urls),
        (None, None),
        ("x", "?"),
    ]
    examples = make_df(spark, labeled_rows, url=pa.string(), verdict=pa.string())
    pages_df = pages(
        spark, list(enumerate([*unseen_urls[0], *unseen_urls[1], bad_urls[0]]))
    )
    classified = sorted(
        classify_urls(pages_df, make_rules_df(spark, []), examples=examples).collect()
    )
    assert [(row.rule, row.verdict) for row in classified] == [(None, ALLOW)] * 100 + [
        (None, BLOCK)
    ] * 101


@pytest.mark.parametrize("frequent_grams", [50, 10**6])
def test_unmatched_hosts_are_classified_by_smoothed_ngram_models(spark, frequent_grams):
    matched_urls = make_urls("a.test", "b.test", 0)
    unmatched_urls = make_urls("c.test", "c.test", 1)
    urls = [
        *unmatched_urls[0],
        *unmatched_urls[1],
        *matched_urls[0],
        *matched_urls[1],
        "http://c.test/😀漢",
    ]
    pages_df = pages(spark, list(enumerate(urls)))
    classified = sorted(
        classify_urls(pages_df, RULES, order=3, frequent_grams=frequent_grams).collect()
    )
    assert [row.verdict for row in classified[:200]] == [ALLOW] * 100 + [BLOCK] * 100
    good_urls, bad_urls = (
        {url for url in class_urls if zlib.crc32(url.encode()) % 5}
        for class_urls in matched_urls
    )
    for row in classified[::20]:
        url = urls[row.page_id]
        assert row.log_ratio == pytest.approx(
            log_likelihood(url, good_urls, 3) - log_likelihood(url, bad_urls, 3),
            abs=1e-5,
        )


def test_without_allowed_examples_only_rules_block(spark):
    rows = list(enumerate([*make_urls("", "b.test", 0)[1], "http://c.test/casino777"]))
    assert collect_sorted_tuples(
        classify_urls(pages(spark, rows), RULES).filter("verdict = 'allow'"), "page_id"
    ) == [(100,)]


def test_sample_verdicts_use_longest_matching_rule(spark, sample_dir):
    urls = dict(read_table_rows(sample_dir, "pages", "page_id", "url"))
    for row in queries.url_verdicts(spark, sample_dir).collect():
        host, path = re.search("://([^/?#]*)([^?#]*)", urls.pop(row.page_id)).groups()
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, row.verdict)
        )[1:]
    assert not urls


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), RULES).collect() == []
