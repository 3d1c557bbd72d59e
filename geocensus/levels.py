"""Administrative levels and the columns that identify a unit at each level.

A place has a base name and a title ("Bến Nghé" is a "Phường"). Each has a normalized key
(lowercase, without accents or spaces) in a column with the `_en` suffix.
"""

from dataclasses import dataclass

TITLE_COLUMNS = {"city": "city_title", "district": "dist_title", "ward": "ward_title"}
KEY_COLUMNS = {
    "city": "city_en",
    "district": "dist_en",
    "ward": "ward_en",
    "city_title": "city_title_en",
    "dist_title": "dist_title_en",
    "ward_title": "ward_title_en",
}


@dataclass(frozen=True)
class AdminLevel:
    """One level of the hierarchy city > district > ward."""

    id: str
    names: tuple[str, ...]
    boundary_columns: tuple[str, ...]

    @property
    def name(self) -> str:
        """The name column of this level, excluding its parent levels."""
        return self.names[-1]

    @property
    def titles(self) -> tuple[str, ...]:
        """The title columns that disambiguate units with the same name. Map data has no city title."""
        return tuple(TITLE_COLUMNS[name] for name in self.names[1:])

    @property
    def spelling(self) -> tuple[str, ...]:
        """The name and title columns in their original spelling, from which all normalized keys are derived."""
        return self.names + self.titles

    @property
    def keys(self) -> tuple[str, ...]:
        """The normalized key columns for the names."""
        return tuple(KEY_COLUMNS[name] for name in self.names)

    @property
    def title_keys(self) -> tuple[str, ...]:
        """The normalized key columns for the titles."""
        return tuple(KEY_COLUMNS[title] for title in self.titles)

    @property
    def match_columns(self) -> tuple[str, ...]:
        """All columns compared by any matching tier."""
        return self.spelling + self.keys + self.title_keys

    @property
    def survey_keys(self) -> tuple[str, ...]:
        """The key columns that identify a unit within the single city covered by the survey."""
        return self.keys[1:]


DISTRICT = AdminLevel(
    id="dist_id",
    names=("city", "district"),
    boundary_columns=(
        "city",
        "city_en",
        "dist_id",
        "district",
        "dist_title",
        "dist_en",
        "dist_title_en",
    ),
)
WARD = AdminLevel(
    id="ward_id",
    names=("city", "district", "ward"),
    boundary_columns=(
        *DISTRICT.boundary_columns,
        "ward_id",
        "ward",
        "ward_title",
        "ward_en",
        "ward_title_en",
    ),
)
