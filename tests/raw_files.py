"""Build GeoJSON files, shapefiles and XLSX workbooks for round-trip tests of the readers."""

import json
import struct
import zipfile
from io import BytesIO
from xml.sax.saxutils import escape

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def geojson(rows: list[dict], **json_options) -> bytes:
    """Serialize rows as a FeatureCollection with uppercase property names; single polygons use the Polygon type."""

    def to_geometry(polygons):
        if polygons is None:
            return None
        if len(polygons) == 1:
            return {"coordinates": polygons[0], "type": "Polygon"}
        return {"type": "MultiPolygon", "coordinates": polygons}

    features = [
        {
            "type": "Feature",
            "geometry": to_geometry(row["geometry"]),
            "properties": {
                name.upper(): value for name, value in row.items() if name != "geometry"
            },
        }
        for row in rows
    ]
    return json.dumps(
        {"features": features, "type": "FeatureCollection"}, **json_options
    ).encode()


def shp(shapes: list[list | None]) -> bytes:
    """Serialize shapes as a .shp file; each shape is a flat list of rings, or None."""
    body = b""
    for record_number, rings in enumerate(shapes, start=1):
        record = struct.pack("<i", 0)
        if rings is not None:
            coords = [value for ring in rings for vertex in ring for value in vertex]
            ring_offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            record_format = f"<i32x2i{len(rings)}i{len(coords)}d"
            record = struct.pack(
                record_format, 5, len(rings), len(coords) // 2, *ring_offsets, *coords
            )
        body += struct.pack(">2i", record_number, len(record) // 2) + record
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, 5)
        + body
    )


def dbf(fields: dict[str, str], rows: list[dict]) -> bytes:
    """Serialize rows as a .dbf file; `fields` maps names to type "C" or "N", and rows are keyed by lowercase name."""
    width = 60
    content = struct.pack(
        "<4BIHH20x",
        3,
        120,
        1,
        1,
        len(rows),
        33 + 32 * len(fields),
        1 + width * len(fields),
    )
    content += b"".join(
        struct.pack("11sc4xB15x", name.encode(), field_type.encode(), width)
        for name, field_type in fields.items()
    )
    content += b"\r"
    for row in rows:
        content += b" "
        for name, field_type in fields.items():
            value = row.get(name.lower())
            text = b"" if value is None else str(value).encode()
            content += text.ljust(width) if field_type == "C" else text.rjust(width)
    return content + b"\x1a"


def xlsx(rows: dict[int, list], shared: bool = True) -> bytes:
    """Build a workbook whose first sheet contains `rows`, a mapping from row number to cell values."""
    shared_strings: dict[str, int] = {}

    def render_text(value: str) -> str:
        return '<t xml:space="preserve">' + escape(value, {"\r": "&#13;"}) + "</t>"

    def render_cell(row_number: int, col_index: int, value) -> str:
        col_letters = (
            chr(ord("A") + col_index // 26 - 1) if col_index >= 26 else ""
        ) + chr(ord("A") + col_index % 26)
        tag_prefix = f'<c r="{col_letters}{row_number}"'
        if value is None:
            return ""
        if not isinstance(value, str):
            return f"{tag_prefix}><v>{value}</v></c>"
        if shared:
            return f'{tag_prefix} t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'{tag_prefix} t="inlineStr"><is>{render_text(value)}</is></c>'

    sheet_data = "".join(
        f'<row r="{row_number}">'
        + "".join(render_cell(row_number, *entry) for entry in enumerate(values))
        + "</row>"
        for row_number, values in sorted(rows.items())
    )
    return xlsx_from_xml(
        sheet_data,
        "".join(f"<si>{render_text(value)}</si>" for value in shared_strings),
    )


def xlsx_from_xml(sheet_data: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook from raw sheet XML. Its first sheet is deliberately not the part named sheet1."""
    relationships = [
        ("a", "worksheet", "worksheets/sheet1.xml"),
        ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    relationships.append(("c", "sharedStrings", "sharedStrings.xml"))
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELATIONS}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        + "".join(
            f'<Relationship Id="{rel_id}" Type="{_RELATIONS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        + "</Relationships>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>'
        '<row r="9"><c r="D9"><v>1</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN}">{shared_strings_xml}</sst>',
    }
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
