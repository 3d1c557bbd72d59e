"""Tests for place name normalization. The misspelt and irregularly spaced labels are synthetic."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from geocensus import rules as rule_packs
from geocensus.functions import names
from geocensus.levels import DISTRICT, WARD
from geocensus.operators import cleaning
from geocensus.vietnam import VIETNAM_2019_RULES


def evaluate(spark, function, labels, *args):
    df = spark.createDataFrame([(label,) for label in labels], "label string")
    return dict(df.select("label", function(F.col("label"), *args)).collect())


def test_fold_removes_accents_case_and_spaces_only(spark):
    expected = {
        "Thị xã Đồng-Xoài": "thixadong-xoai",
        unicodedata.normalize("NFD", "Phường Bến Nghé"): "phuongbennghe",
        "Hoà\N{NO-BREAK SPACE}Ðông ð": "hoadongd",
        "M'Đrắk\t07\n": "m'drak\t07\n",
        "Ǣ ß Ø": "æßø",
        "Αθήνα 村 й": "αθήνα村й",
        "": "",
        None: None,
    }
    assert evaluate(spark, names.fold, expected) == expected


def test_fold_is_idempotent(spark):
    characters = [chr(code) for code in range(1, 0x2200)]
    folded_twice = evaluate(
        spark, lambda label: names.fold(names.fold(label)), characters
    )
    assert folded_twice == evaluate(spark, names.fold, characters)


def test_titles_are_extracted_and_stripped_case_insensitively(spark):
    titles = VIETNAM_2019_RULES.pairs("title")
    expected = {
        f"{case(prefix)} Ên": title
        for prefix, title in titles
        for case in (str.lower, str.upper, str.title)
    }
    assert evaluate(spark, names.canonical_title, expected, titles) == expected
    assert set(
        evaluate(
            spark, names.strip_title, expected, VIETNAM_2019_RULES.patterns("title")
        ).values()
    ) == {"Ên"}


def test_strip_title_removes_only_one_leading_prefix(spark):
    decomposed = unicodedata.normalize("NFD", "Xã An ")
    expected = {
        "Xã Xã Đàn": "Xã Đàn",
        "Xã\t\N{NO-BREAK SPACE}An\nPhú \n": "An\nPhú",
        "Xãng": "ng",
        "Xã ": "",
        " Xã An ": " Xã An ",
        decomposed: decomposed,
        "Tx An": "Tx An",
        "Xã $1 \\": "$1 \\",
        None: None,
    }
    assert (
        evaluate(
            spark, names.strip_title, expected, VIETNAM_2019_RULES.patterns("title")
        )
        == expected
    )


def test_first_listed_prefix_takes_precedence_and_patterns_are_literal(spark):
    titles = [
        ("ab", "First"),
        ("abc", "Longer"),
        ("ab", "Again"),
        ("[x]+", "Literal"),
        ("Q", "Never"),
    ]
    expected = {"ABCD": "First", "[X]+y": "Literal", "xx": "xx", "Q1": "Q1"}
    assert evaluate(spark, names.canonical_title, expected, titles) == expected
    assert evaluate(spark, names.strip_title, [" a "], []) == {" a ": " a "}


def test_leading_zeros_are_stripped_only_from_ascii_digit_names(spark):
    expected = {
        "007": "7",
        "00": "0",
        "100": "100",
        "07A": "07A",
        "-07": "-07",
        "07\n": "07\n",
        "0٧": "0٧",
    }
    assert evaluate(spark, names.canonical_number, expected) == expected


@pytest.mark.parametrize("n_idle_rules", [0, 500])
def test_substring_replacements_are_applied_once_each_in_order(spark, n_idle_rules):
    replacements = [
        ("b", "c"),
        ("a", "b"),
        ("b", "bb"),
        *((f"#{i}", "") for i in range(n_idle_rules)),
    ]
    expected = {"a b a": "bb c bb", "A": "A", None: None}
    assert evaluate(spark, names.replace_substrings, expected, replacements) == expected
    expected_applied = {"a": [1, 2], "b": [0], None: []}
    assert (
        evaluate(spark, names.applied_replacements, expected_applied, replacements)
        == expected_applied
    )


def test_normalizes_census_labels_with_vietnam_rules(spark):
    cases = {
        "city": {
            "Thành phố Hồ Chí Minh": ("HồChíMinh", "ThànhPhố", "hochiminh", "thanhpho"),
            "Tỉnh Thanh Hoá": ("ThanhHóa", "Tỉnh", "thanhhoa", "tinh"),
            "Hà Nội": ("HàNội", "HàNội", "hanoi", "hanoi"),
        },
        "district": {
            "TP. Cao Lãnh": ("CaoLãnh", "Thành Phố", "caolanh", "thanhpho"),
            "Đảo Cồn Cỏ": ("CồnCỏ", "Huyện", "conco", "huyen"),
            "01": ("1", "01", "1", "01"),
        },
        "ward": {
            "Phường 01": ("1", "Phường", "1", "phuong"),
            "Xã La Tơi": ("IaTơi", "Xã", "iatoi", "xa"),
            "Phường Phường Đúc": ("Đúc", "Phường", "duc", "phuong"),
            "Thị trấn Phước Cát": ("PhướcCát1", "ThịTrấn", "phuoccat1", "thitran"),
            None: (None, None, None, None),
        },
    }
    for (name, expected), prefix in zip(cases.items(), ("city", "dist", "ward")):
        df = spark.createDataFrame(
            [(label,) * 4 for label in expected], ["label", *WARD.names]
        )
        normalized_df = cleaning.normalize_labels(df, WARD, VIETNAM_2019_RULES)
        result_df = normalized_df.select(
            "label", name, f"{prefix}_title", f"{prefix}_en", f"{prefix}_title_en"
        )
        assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_cleans_map_names_with_vietnam_rules(spark):
    features_df = spark.createDataFrame(
        [
            ("a", "X", "CaoLãnh(Thànhphố)", "Thànhphố"),
            ("b", "X", "ThànhPhốBắcKạn", "NA"),
            ("c", None, "QuiNhơn", None),
        ],
        ["gid_2", "name_1", "name_2", "type_2"],
    )
    districts_df = cleaning.clean_district_names(features_df, VIETNAM_2019_RULES)
    titles = dict(districts_df.select("district", "dist_title").collect())
    assert titles == {"BắcKạn": "NA", "CaoLãnh": "ThànhPhố", "QuyNhơn": None}
    wards_df = spark.createDataFrame(
        [
            ("VNM.39.1.15_1", "a", None, "Xã"),
            ("w", "b", "XãCưYang(Xã)", "Xã"),
            ("orphan", "z", "An", "Xã"),
        ],
        ["gid_3", "gid_2", "name_3", "type_3"],
    )
    cleaned_df = cleaning.clean_ward_names(wards_df, districts_df, VIETNAM_2019_RULES)
    assert dict(cleaned_df.select("ward", "dist_en").collect()) == {
        "ThanhPhú": "caolanh",
        "CưJang": "backan",
    }


def test_survey_name_cleaning_preserves_known_quirks(spark):
    expected = {
        "District 1": "1",
        "District 01": "01",
        "Binh Tan": "binhtan",
        "Binh Tan District": "binhtanquan",
        "Quang Trung": "gtrung",
    }
    survey_df = spark.createDataFrame(
        [(label, label) for label in expected], ["label", "dist_name"]
    )
    assert (
        dict(
            cleaning.clean_survey_names(
                survey_df, DISTRICT, VIETNAM_2019_RULES
            ).collect()
        )
        == expected
    )


def test_large_rule_pack_is_applied_by_join_and_first_rule_takes_precedence(spark):
    id_rules_df = spark.range(10, 50_010).selectExpr(
        "id", "'ward_id'", "'W' || id % 40000", "'Name' || id"
    )
    other_rules = [
        (0, "title", "xã", "Xã"),
        (1, "ward_name", "Cũ", "Mới"),
        (2, "ward_name", "Mới", "NeverChained"),
    ]
    rules_df = spark.createDataFrame(other_rules, list(rule_packs.Rule._fields)).union(
        id_rules_df
    )
    rules = rule_packs.NameRules.from_table(rules_df)
    assert len(rules.rules) == 1
    rows = [(ward, "D", "XãCũ", "Xã") for ward in ("W10", "W39999", "other")] + [
        ("blank", "D", None, None)
    ]
    wards_df = spark.createDataFrame(rows, ["gid_3", "gid_2", "name_3", "type_3"])
    cleaned_df = cleaning.clean_ward_names(
        wards_df, spark.createDataFrame([("D",)], ["dist_id"]), rules
    )
    expected = {"W10": "Name10", "W39999": "Name39999", "other": "Mới", "blank": None}
    assert dict(cleaned_df.select("ward_id", "ward").collect()) == expected
