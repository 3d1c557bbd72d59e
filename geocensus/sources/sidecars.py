"""Parse the CRS and text encoding from a shapefile's .prj and .cpg sidecar files."""

import codecs
import math
import re

from geocensus.functions.projections import FLATTENING, SEMI_MAJOR_AXIS

WGS84_EPSG = 4326


def parse_prj_epsg(prj: bytes) -> int | None:
    """Return the EPSG code if a .prj's parameters match WGS 84 in degrees or a WGS 84 UTM zone, otherwise None."""
    wkt = re.sub(r"[\s_]", "", prj.decode("utf-8-sig", "replace")).lower()

    def extract_numbers(keyword: str, name: str = '[^"]*') -> list[float]:
        matches = re.findall(
            rf'\b{keyword}\["{name}"((?:,[-+]?[\d.]+(?:e[-+]?\d+)?)+)', wkt
        )
        return [float(number) for match in matches for number in match.split(",")[1:]]

    def all_close(actual: list[float], *expected: float) -> bool:
        return len(actual) == len(expected) and all(map(math.isclose, actual, expected))

    try:
        is_wgs84 = re.search(r'datum\["[^"]*(wgs|worldgeodeticsystem)(19)?84', wkt)
        if not is_wgs84 or not all_close(
            extract_numbers("spheroid") + extract_numbers("primem"),
            SEMI_MAJOR_AXIS,
            1 / FLATTENING,
            0,
        ):
            return None
        if wkt.startswith("geogcs["):
            return (
                WGS84_EPSG
                if all_close(extract_numbers("unit"), math.radians(1))
                else None
            )
        param_names = (
            "centralmeridian",
            "falsenorthing",
            "falseeasting",
            "scalefactor",
            "latitudeoforigin",
        )
        (central_meridian,), (false_northing,), *fixed_params = (
            extract_numbers("parameter", name) for name in param_names
        )
    except ValueError:
        return None
    is_utm = all_close(
        sum(fixed_params, extract_numbers("unit")),
        math.radians(1),
        1,
        500_000,
        0.9996,
        0,
    )
    zone = (central_meridian + 183) / 6
    base_epsg = {0: 32600, 10_000_000: 32700}.get(false_northing)
    if (
        is_utm
        and 'projection["transversemercator"' in wkt
        and base_epsg
        and zone in range(1, 61)
    ):
        return base_epsg + int(zone)
    return None


def parse_cpg_encoding(cpg: bytes) -> str | None:
    """Return the codec name if a .cpg declares UTF-8 or a Windows code page number, otherwise None."""
    name = cpg.decode("utf-8-sig", "replace").strip().lower()
    if name == "utf-8":
        return name
    try:
        return codecs.lookup(f"cp{name}").name if re.fullmatch("[0-9]+", name) else None
    except LookupError:
        return None
