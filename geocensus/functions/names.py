"""Column expressions for parsing and normalizing place labels. Null inputs return null."""

import json
import re
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from geocensus.functions.formulas import ColumnOrName, apply_sql_lambda

StringPairs = Sequence[tuple[str, str]]

# Unicode ranges for precomposed Latin letters and combining marks.
_LATIN_LETTERS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00), range(0x212A, 0x212C))
_COMBINING_MARKS = range(0x0300, 0x0370)
# D with stroke has no decomposition, and the look-alike eth is often typed in its place.
_STROKED_D = "ĐđÐð"
_SPACES = " \N{NO-BREAK SPACE}"
_WHITE_SPACE = r"\p{IsWhite_Space}"

# Longer replacement lists use `aggregate`, since nested calls would overflow the planner's stack.
_MAX_NESTED_REPLACEMENTS = 64


@cache
def _build_accent_folding_table() -> tuple[str, str]:
    """Build the matching and replacement strings for `translate`. Characters with no replacement are deleted."""
    base_letters = dict.fromkeys(_STROKED_D, "d")
    for letter in map(chr, chain(*_LATIN_LETTERS)):
        base = unicodedata.normalize("NFD", letter)[0]
        if base != letter:
            base_letters[letter] = base
    deleted_chars = "".join(map(chr, _COMBINING_MARKS)) + _SPACES
    return "".join(base_letters) + deleted_chars, "".join(base_letters.values())


def fold(label: ColumnOrName) -> Column:
    """Return a label's normalized key: lowercased, with Latin accents and spaces removed."""
    accented, unaccented = _build_accent_folding_table()
    return F.lower(F.translate(label, accented, unaccented))


def _prefix_pattern(prefixes: Sequence[str]) -> str:
    """Build a regex matching the first of `prefixes` that the lowercased text starts with."""

    def case_insensitive_pattern(char: str) -> str:
        upper = char.upper()
        if upper != char and upper.lower() == char:
            return f"[{char}{upper}]"
        return re.escape(char)

    alternatives = [
        "".join(map(case_insensitive_pattern, prefix))
        for prefix in prefixes
        if prefix == prefix.lower()
    ]
    return f"^(?:{'|'.join(alternatives)})" if alternatives else "^(?!)"


def strip_title(label: ColumnOrName, prefixes: Sequence[str]) -> Column:
    """Remove the first matching prefix, ignoring case, and trim the remainder.

    No word boundary is required, as names in map data have no spaces. Labels with no match are unchanged.
    """
    pattern = (
        f"(?s){_prefix_pattern(prefixes)}{_WHITE_SPACE}*+((?:.*[^{_WHITE_SPACE}])?).*"
    )
    return F.regexp_replace(label, pattern, "$1")


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return strip_title(text, [""])


def canonical_title(label: ColumnOrName, titles: StringPairs) -> Column:
    """Return the canonical title for the label's prefix, falling back to the label if no prefix matches."""
    prefix = F.regexp_extract(
        label, _prefix_pattern([prefix for prefix, _ in titles]), 0
    )
    return F.coalesce(lookup_value(F.lower(prefix), titles), label)


def lookup_value(key: ColumnOrName, pairs: StringPairs) -> Column:
    """Return the value of the first pair matching `key`, or null if there is none."""
    mapping_json = json.dumps(dict(reversed(pairs)))
    return F.try_element_at(F.from_json(F.lit(mapping_json), "map<string,string>"), key)


def replace_substrings(label: Column, corrections: StringPairs) -> Column:
    """Replace every literal occurrence of each pattern in order, applying each to the previous result."""
    if len(corrections) > _MAX_NESTED_REPLACEMENTS:
        return F.aggregate(
            _pairs_literal(corrections),
            label,
            lambda text, pair: F.replace(text, pair[0], pair[1]),
        )
    for pattern, replacement in corrections:
        label = F.replace(label, F.lit(pattern), F.lit(replacement))
    return label


def applied_replacements(label: ColumnOrName, corrections: StringPairs) -> Column:
    """Return the zero-based indices of the corrections that match when `replace_substrings` applies them in order."""
    merge_sql = """(state, pair) -> struct(
        replace(state.text, pair[0], pair[1]) AS text,
        state.turn + 1 AS turn,
        if(contains(state.text, pair[0]), array_append(state.hits, state.turn), state.hits) AS hits)"""
    initial_state = apply_sql_lambda(
        label,
        "text -> struct(text AS text, 0 AS turn, cast(array() AS array<int>) AS hits)",
    )
    return F.call_function(
        "aggregate",
        _pairs_literal(corrections),
        initial_state,
        F.expr(merge_sql),
        F.expr("state -> state.hits"),
    )


def _pairs_literal(pairs: StringPairs) -> Column:
    return F.from_json(F.lit(json.dumps(list(pairs))), "array<array<string>>")


def strip_qualifier(name: ColumnOrName) -> Column:
    """Return the text before the first opening parenthesis."""
    return F.substring_index(name, "(", 1)


def remove_spaces(label: ColumnOrName) -> Column:
    """Remove ASCII spaces, leaving other whitespace unchanged."""
    return F.replace(label, F.lit(" "))


def canonical_number(name: ColumnOrName) -> Column:
    """Strip leading zeros from an all-digit name."""
    return F.regexp_replace(name, r"^0+(?=[0-9]+\z)", "")


def translate_label(
    label: ColumnOrName, english_title: str, native_title: str
) -> Column:
    """Convert an English label such as "District 7" to a normalized key, translating its title."""
    return remove_spaces(
        F.lower(F.replace(label, F.lit(english_title), F.lit(native_title)))
    )
