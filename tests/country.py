"""Test data for a small country made up mostly of edge cases. All names, counts and data errors are synthetic."""

import math
import random
import unicodedata
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from geocensus.functions.geometry import GEOMETRY_TYPE
from geocensus.rules import NameRules
from geocensus.sources.delivery import FILE_NAMES
from geocensus.sources.tables import SCHEMAS
from geocensus.vietnam import VIETNAM_2019_RULES
from tests import raw_files

START_TIME = datetime(2020, 1, 1, tzinfo=timezone.utc)
RULES = NameRules.from_pairs(
    {
        "title": VIETNAM_2019_RULES.pairs("title"),
        "survey_title": VIETNAM_2019_RULES.pairs("survey_title"),
        "district_name": [
            ("CũKỹ", "MớiMẻ"),
            ("CũKỹ", "Unused"),
            ("MớiMẻ", "NeverChained"),
        ],
        "ward_name": [("LệchLạc", "HòaAn")],
        "ward_id": [("W.1.2", "ĐứcTín")],
        "census_city": [("Hoá", "Hóa")],
        "census_ward": [
            ("Lệch Lạc", "Đức Tín"),
            ("trấn Đức Tín", "trấn Đức Tín 1"),
            ("a.*", "Unused"),
        ],
    }
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    GEOMETRY_TYPE: pa.list_(pa.list_(pa.list_(pa.list_(pa.float64())))),
}
# One tuple per district: (map city, map district, map district type, census city label, census district label).
_DISTRICTS = [
    ("HồChíMinh", "Quận1", "Quận", "Thành phố Hồ Chí Minh", "Q. 01"),
    ("HồChíMinh", "BìnhLợi(Huyện)", "Huyện", "TP. Hồ Chí Minh", "Huyện Bình Lợi"),
    ("HồChíMinh", "VắngMặt", "Quận", "Thành phố Hồ Chí Minh", "Quận Vắng Mặt"),
    ("ThanhHóa", "CũKỹ", "Thànhphố", "Tỉnh Thanh Hoá", "Thị xã Mới Mẻ"),
    ("ThanhHóa", "SôngĐôi", "Huyện", "Tỉnh Thanh Hoá", "Huyện Sông Đôi"),
    ("ThanhHóa", "SôngĐôi", "Thịxã", "Thanh Hóa", "TX. Sông Ðôi"),
    ("ThanhHóa", "NúiCao", None, "Tỉnh Thanh Hoá", "HUYỆN NÚI CAO"),
    (None, None, "NA", "Tỉnh Xa Xôi", ""),
]
_WARD_NAMES = [
    "Hòa An",
    "Hoà An",
    "Đức Tín",
    "Lệch Lạc",
    "Quang Vinh",
    "Long Thạnh Mỹ",
    "M'Đrắk",
    "3",
    "03",
    "NA",
]
_WARDS_PER_DISTRICT = 8
# Grid positions (row, column) of a ward that the map places at the first and the census lists at the second.
_MOVED_WARD, _MOVED_TO = (6, 4), (3, 4)
_WEST, _SOUTH, _SIDE = 106.6875, 10.75, 1 / 128


def make_square(
    x: float, y: float, side: float, clockwise: bool = False
) -> list[list[float]]:
    """Return a closed square ring with its south-west corner at (x, y)."""
    ring = [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]
    return [[float(x), float(y)] for x, y in (ring[::-1] if clockwise else ring)]


def make_star(
    x: float, y: float, radius: float, n_vertices: int, rng: random.Random
) -> list[list[float]]:
    """Return a closed, star-shaped ring around (x, y) with no self-intersections."""
    polar = [
        (radius * rng.uniform(0.5, 1), 2 * math.pi * i / n_vertices)
        for i in range(n_vertices)
    ]
    ring = [[x + r * math.cos(angle), y + r * math.sin(angle)] for r, angle in polar]
    return ring + ring[:1]


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
        ),
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to `output_dir` as Parquet. Omitted tables are empty; name_rules defaults to `RULES`."""
    output_dir.mkdir(parents=True, exist_ok=True)
    tables = {
        "name_rules": [rule._asdict() for rule in reversed(RULES.rules)],
        **tables,
    }
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the input tables in random row order. source_files holds the map, survey and census as raw files."""
    rng = random.Random(seed)
    tables = {table: [] for table in SCHEMAS if table != "name_rules"}
    addresses = _add_maps(tables, rng)
    for table in ("census_population", "census_households", "census_age"):
        tables[table] = _make_report_rows(table, addresses, rng)
    _add_feeds(tables, addresses, rng)
    tables["source_files"] = [
        {
            "path": path,
            "modified_at": START_TIME + timedelta(days=rng.randrange(4)),
            "content": content,
        }
        for path, content in to_raw_files(tables).items()
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_ward_geometry(x: float, y: float, variant: int) -> list | None:
    ring = make_square(x, y, _SIDE)
    hole = make_square(x + _SIDE / 4, y + _SIDE / 4, _SIDE / 4)
    edge_cases = [
        None,
        [],
        [[ring[::-1]]],
        [[ring[:-1]]],
        [[ring[:2] + ring[1:]]],
        [[ring, hole]],
        [[ring, hole[::-1]], [make_square(x - 1, y, _SIDE / 8)]],
        [[ring[:2] + ring[:1]]],
        [[ring[:1] * 4, hole[:1]], [ring]],
        [[[ring[0], ring[1], [x + _SIDE / 4, y + _SIDE], ring[2], ring[0]]]],
        [[], [ring, []]],
    ]
    return (
        edge_cases[variant // 3]
        if variant % 3 == 0 and variant // 3 < len(edge_cases)
        else [[ring]]
    )


def _add_maps(tables: dict, rng: random.Random) -> list[tuple[str, str, str]]:
    """Populate the map and survey tables, and return each ward's (city, district, ward) labels in census format."""
    addresses, fids = [], count(1)

    def add_survey_records(
        table: str, easting: float, northing: float, side: float, **labels
    ) -> None:
        solid = [[make_square(easting, northing, side, clockwise=True)]]
        with_hole = [[solid[0][0], make_square(easting + 90, northing + 70, 110)]]
        for geometry in rng.choice(
            [
                [solid],
                [solid],
                [with_hole],
                [solid, solid],
                [with_hole, solid],
                [None],
                [None, with_hole],
            ]
        ):
            metric_columns = [
                name for name, dtype in SCHEMAS[table].items() if dtype == "double"
            ]
            edge_values = [None, 0.0, -5.0, math.inf]
            metrics = {
                name: rng.choice(
                    [*edge_values, *(rng.uniform(1e3, 1e4) for _ in range(5))]
                )
                for name in metric_columns
            }
            tables[table].append(
                {
                    "fid": next(fids),
                    "dist_id": "007",
                    "geometry": geometry,
                    **labels,
                    **metrics,
                }
            )

    for row, (city, district, title, city_label, district_label) in enumerate(
        _DISTRICTS
    ):
        parent_fields = {
            "gid_1": city and f"C.{city}",
            "name_1": city,
            "gid_2": f"D.{row}",
            "name_2": district,
        }
        boundary = _make_ward_geometry(_WEST, _SOUTH + row * _SIDE, 21 - 3 * row)
        tables["national_districts"].append(
            {**parent_fields, "type_2": title, "geometry": boundary}
        )
        survey_name = (
            ["District 1", "Binh Loi", "Vang Mat District"][row] if row < 3 else None
        )
        if row < 4:
            add_survey_records(
                "survey_districts",
                684_500,
                1_188_800 + 900 * row,
                3_000,
                dist_name=survey_name,
            )
        for column in range(_WARDS_PER_DISTRICT):
            name, ward_title = rng.choice(_WARD_NAMES), rng.choice(
                ["Xã", "Phường", "Thị trấn"]
            )
            if (row, column) == _MOVED_WARD:
                name = "Dời Chỗ"
            census_name = {_MOVED_WARD: "Tên Khác", _MOVED_TO: "Dời Chỗ"}.get(
                (row, column), name
            )
            addresses.append(
                (city_label, district_label, f"{ward_title} {census_name}")
            )
            compact = name.replace(" ", "")
            tables["national_wards"].append(
                {
                    **parent_fields,
                    "gid_2": rng.choices([f"D.{row}", None, "D.unknown"], [30, 1, 1])[
                        0
                    ],
                    "gid_3": f"W.{row}.{column}",
                    "name_3": rng.choices(
                        [compact, f"{compact}(Xã)", f"XÃ\t{compact} ", None],
                        [12, 1, 1, 1],
                    )[0],
                    "type_3": rng.choices(
                        [ward_title.replace(" ", ""), "NA", None], [10, 1, 1]
                    )[0],
                    "geometry": _make_ward_geometry(
                        _WEST + column * _SIDE,
                        _SOUTH + row * _SIDE,
                        (row * 8 + column - 26) % 64,
                    ),
                }
            )
            ascii_name = (
                unicodedata.normalize("NFD", name.replace("Đ", "D"))
                .encode("ascii", "ignore")
                .decode()
            )
            if row < 3 and rng.random() < 0.8:
                label = rng.choices(
                    [f"Ward {ascii_name}", ascii_name, name, None], [8, 3, 1, 1]
                )[0]
                corner = (684_540 + 855 * column, 1_188_850 + 864 * row)
                add_survey_records(
                    "survey_wards",
                    *corner,
                    rng.uniform(800, 900),
                    dist_name=survey_name,
                    com_name=label,
                )
    return addresses


def _add_random_typo(label: str, rng: random.Random) -> str | None:
    variants = [
        None,
        " ",
        label.upper(),
        f" {label}\t",
        label.replace(" ", "\N{NO-BREAK SPACE}"),
        unicodedata.normalize("NFD", label),
        label.replace("Đ", "Ð").replace("òa", "oà"),
        label.replace("Xã", "P.").replace("Phường", "TT."),
        label.partition(" ")[2],
        label[:-1] + "k",
        label + "g",
        "Xã Ωμέγα 村".replace("έ", "e"),
        f'{label}, "see note"\r\nbelow\\',
        "Tổng số",
    ]
    return rng.choice(variants) if rng.random() < 0.4 else label


def _make_random_counts(columns: list[str], rng: random.Random) -> dict:
    counts = {
        name: rng.choices([rng.randrange(1, 3000), None, 0, -7], [30, 6, 3, 1])[0]
        for name in columns
    }
    if "urban" in counts and rng.random() < 0.8:
        counts["total"] = (counts["urban"] or 0) + (counts["rural"] or 0)
    return counts


def _make_report_rows(
    table: str, addresses: list[tuple], rng: random.Random
) -> list[dict]:
    count_columns = [
        name
        for name, dtype in SCHEMAS[table].items()
        if dtype == "bigint" and name != "row_no"
    ]
    row_labels = [(None, None, "Xã Đầu Trang")]
    for start in range(0, len(addresses), _WARDS_PER_DISTRICT):
        city, district, _ = addresses[start]
        if table == "census_age":
            row_labels += [
                (city, "Tổng số", None),
                (None, district, None),
                (None, _add_random_typo(district, rng), None),
            ]
            continue
        wards = [
            _add_random_typo(ward, rng)
            for _, _, ward in addresses[start : start + _WARDS_PER_DISTRICT + 1] * 2
        ]
        row_labels += [
            (city, "Tổng số", None),
            (None, district, wards[0]),
            *((None, None, ward) for ward in wards[1:]),
        ]
        row_labels += [(None, f"{district} Tổng số", None)] * rng.choice([1, 1, 2])
    row_labels.append(("Tổng số", None, None))
    rows = [
        dict(
            zip(("city", "district", "ward"), labels),
            **_make_random_counts(count_columns, rng),
        )
        for labels in row_labels
    ]
    rows_by_file = {"b.xlsx": rows, "a, again.xlsx": rows[:7], "Đ.xlsx": rows[19:30]}
    return [
        {
            name: {**row, "file": file, "row_no": 3 * row_no}[name]
            for name in SCHEMAS[table]
        }
        for file, file_rows in rows_by_file.items()
        for row_no, row in enumerate(file_rows)
    ]


def _add_feeds(tables: dict, addresses: list[tuple], rng: random.Random) -> None:
    def make_labels(ward_index: int) -> dict:
        city, district, ward = addresses[ward_index]
        return {
            "city": rng.choices([city, None], [20, 1])[0],
            "district": district,
            "ward": _add_random_typo(ward, rng),
        }

    def make_timestamps(event_time_column: str) -> dict:
        event_time = START_TIME + timedelta(hours=12 * rng.randrange(8))
        return {
            event_time_column: event_time,
            "received_at": event_time
            + timedelta(hours=rng.choice([0, 1, 24, 25, 400])),
        }

    for record_id in range(200):
        ward_index = rng.randrange(len(addresses))
        row, column = divmod(ward_index, _WARDS_PER_DISTRICT)
        lon = _WEST + (column + rng.random()) * _SIDE
        lat = _SOUTH + (row + rng.random()) * _SIDE
        ward_corner = (_WEST + _SIDE, _SOUTH + 5 * _SIDE)
        edge_case_coords = [
            (lat, lon),
            (0.0, 0.0),
            (None, lat),
            (math.nan, lat),
            (-179.5, -89.0),
            ward_corner,
        ]
        update = {
            "update_id": record_id,
            "store_id": rng.randrange(70),
            "chain": rng.choice(["Mart", "mart", "Shop", None]),
            "status": rng.choice(["open"] * 6 + ["closed", "Open", None]),
            "floor_sqm": rng.choice([None, 55.5]),
            **dict(
                zip(
                    ("lon", "lat"),
                    rng.choice(edge_case_coords) if rng.random() < 0.3 else (lon, lat),
                )
            ),
            **make_labels(ward_index),
            **make_timestamps("updated_at"),
        }
        tables["store_updates"] += [update] * rng.choice([1, 1, 1, 2])
        if record_id % 2:
            revision = {
                "revision_id": record_id,
                "withdrawn": rng.choice([None, False, False, True]),
            }
            revision |= (
                make_labels(ward_index)
                | make_timestamps("issued_at")
                | _make_random_counts(["total", "urban", "rural"], rng)
            )
            tables["census_revisions"] += [revision] * rng.choice([1, 1, 2])
        else:
            is_match = rng.choice([True, False, None])
            candidate_id = f"W.{row}.{column if is_match else column + 3}"
            pair = {
                "pair_id": record_id,
                "gid_3": candidate_id,
                "same_place": is_match,
                **make_labels(ward_index),
            }
            tables["reviewed_pairs"].append(pair)


def to_raw_files(tables: dict[str, list[dict]]) -> dict[str, bytes]:
    """Serialize the map, survey and census tables to raw files, with truncated and empty copies in other folders."""
    files = {
        "map/districts.geojson": raw_files.geojson(
            tables["national_districts"], indent=1
        ),
        "map/wards.geojson": raw_files.geojson(
            tables["national_wards"][:20], ensure_ascii=False
        ),
        "rest/wards.geojson": raw_files.geojson(tables["national_wards"][20:]),
    }
    for table in ("survey_districts", "survey_wards"):
        # Write holes before their exterior ring so the reader has to reconstruct the nesting.
        shapes = [row["geometry"] and row["geometry"][0][::-1] for row in tables[table]]
        files[f"city/{table}.shp"] = raw_files.shp(shapes)
        fields = {"Com_Name": "C"} if table == "survey_wards" else {}
        fields |= {"DIST_NAME": "C", "Dist_ID": "C", "Pop_2019": "N"}
        files[f"city/{table}.dbf"] = raw_files.dbf(fields, tables[table])
    for table in ("census_population", "census_households", "census_age"):
        columns = list(SCHEMAS[table])[2:]
        two_row_header = {3: ["labels", None, None, "counts"], 4: [None, *columns[1:]]}
        header = {
            1: ["Table 1"],
            **({3: columns} if table == "census_population" else two_row_header),
        }
        for file_index, file in enumerate(
            sorted({row["file"] for row in tables[table]})
        ):
            rows = [row for row in tables[table] if row["file"] == file]
            body = {
                max(header) + 1 + row["row_no"]: [row[name] for name in columns]
                for row in rows
            }
            files[f"{file}/{FILE_NAMES[table]}"] = raw_files.xlsx(
                header | body, shared=file_index % 2 == 0
            )
    for path, content in list(files.items()):
        name = path.rpartition("/")[2]
        files |= {f"cut/{name}": content[:-9], f"empty/{name}": b""}
    return files | {
        "alone/survey_wards.shp": files["city/survey_wards.shp"],
        "city/survey_wards.cpg": b"UTF-8",
    }
