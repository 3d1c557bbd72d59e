"""Rule sets of administrative titles and manual corrections used to normalize place names."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

# Rule sets up to this size are inlined as literals in the query plan. In larger sets, lookup rules are applied
# with a join, as is any other kind that exceeds this limit on its own.
INLINE_RULES = 256
LOOKUP_KINDS = ("district_name", "ward_name", "ward_id")
PATTERN_KINDS = (
    "title",
    "survey_title",
    "census_city",
    "census_district",
    "census_ward",
)

SUBTOTAL_MARKER = "Tổng số"
SURVEYED_CITY = "HồChíMinh"
SURVEY_EPSG = 32648


class Rule(NamedTuple):
    """A name normalization rule. `pattern` is a literal string, and `kind` determines what it matches.

    title                       a lower-case prefix of a label; the replacement is its title
    survey_title                an unaccented prefix of a survey name, which is removed
    district_name, ward_name    a full name in the national map
    ward_id                     a ward id in the national map; the replacement is its name
    census_city, census_ward    a substring of a census label
    """

    rule_no: int
    kind: str
    pattern: str
    replacement: str


@dataclass(frozen=True)
class NameRules:
    """Rules in application order, plus the city covered by the detailed survey and that survey's EPSG code."""

    rules: tuple[Rule, ...]
    surveyed_city: str = SURVEYED_CITY
    survey_epsg: int = SURVEY_EPSG
    # Rules whose kind is in `joined_kinds` are stored in this DataFrame instead of in `rules`.
    table: DataFrame | None = None
    joined_kinds: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, table: DataFrame) -> "NameRules":
        """Load a rule set from a DataFrame of any size whose columns include the fields of `Rule`."""
        table = table.select(*Rule._fields)
        rows, joined_kinds = table.take(INLINE_RULES + 1), ()
        if len(rows) > INLINE_RULES:
            counts_by_kind = dict(
                table.filter(table["kind"].isin(*PATTERN_KINDS))
                .groupBy("kind")
                .count()
                .collect()
            )
            joined_kinds = (
                *LOOKUP_KINDS,
                *(
                    kind
                    for kind in counts_by_kind
                    if counts_by_kind[kind] > INLINE_RULES
                ),
            )
            rows = table.filter(
                table["kind"].isin(
                    [kind for kind in PATTERN_KINDS if kind not in joined_kinds]
                )
            ).collect()
        return cls(
            tuple(sorted(Rule(*row) for row in rows)),
            table=table if joined_kinds else None,
            joined_kinds=joined_kinds,
        )

    @classmethod
    def from_pairs(
        cls, pairs_by_kind: Mapping[str, Iterable[tuple[str, str]]]
    ) -> "NameRules":
        """Build a rule set from (pattern, replacement) pairs per kind, numbered in input order."""
        rule_tuples = [
            (kind, *pair) for kind, pairs in pairs_by_kind.items() for pair in pairs
        ]
        return cls(
            tuple(
                Rule(rule_no, *rule)
                for rule_no, rule in enumerate(rule_tuples, start=1)
            )
        )

    def to_join(self, kind: str) -> DataFrame | None:
        """Return the rules of the given kind as a DataFrame to join, or None if they are inlined."""
        return (
            self.table.filter(self.table["kind"] == kind).drop("kind")
            if kind in self.joined_kinds
            else None
        )

    def of_kind(self, *kinds: str) -> list[Rule]:
        """Return the rules of the given kinds in application order."""
        if joined_kinds := set(kinds) & set(self.joined_kinds):
            raise ValueError(
                f"This pack has too many rules of kind {', '.join(sorted(joined_kinds))} to list them"
            )
        return [rule for rule in self.rules if rule.kind in kinds]

    def pairs(self, kind: str) -> list[tuple[str, str]]:
        """Return the (pattern, replacement) pair of each rule of the given kind."""
        return [(rule.pattern, rule.replacement) for rule in self.of_kind(kind)]

    def patterns(self, kind: str) -> list[str]:
        """Return the pattern of each rule of the given kind."""
        return [rule.pattern for rule in self.of_kind(kind)]
