"""Per-file decoders that turn statement bytes into rows of text cells.

They run inside ``mapInArrow`` tasks on the executors, one file at a time,
and use only the standard library. PDF and legacy ``.xls`` decoding needs a
third-party library; those decoders import it lazily and report that it is
missing instead of failing the job.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from dataclasses import dataclass, field
from xml.etree import ElementTree

# Encodings tried in order; the first that decodes every byte wins.
DEFAULT_ENCODINGS = ("utf-8", "gbk", "gb2312", "big5", "latin1")

UTF8_BOM = b"\xef\xbb\xbf"

_LINE_BREAK = re.compile(r"\r\n|\r|\n")

csv.field_size_limit(1 << 30)


@dataclass
class DecodedTable:
    """One decoded table: rows of cells, with the numeric-cell flags."""

    rows: list[list[str | None]] = field(default_factory=list)
    is_num: list[list[bool]] = field(default_factory=list)
    page: int | None = None
    strategy: str | None = None


@dataclass
class DelimitedResult:
    encoding: str
    delimiter: str
    had_bom: bool
    lines: int
    width: int
    rows: list[list[str | None]]

    @property
    def readable(self) -> bool:
        return self.lines >= 2


def decode_text(data: bytes, encodings=DEFAULT_ENCODINGS) -> tuple[str, str, bool]:
    """Decode bytes with the first encoding that accepts all of them."""
    had_bom = data.startswith(UTF8_BOM)
    body = data[len(UTF8_BOM):] if had_bom else data
    for enc in encodings:
        try:
            return body.decode(enc), enc, had_bom
        except (UnicodeDecodeError, LookupError):
            continue
    return body.decode("latin1"), "latin1", had_bom


def _split_fields(line: str, delimiter: str) -> int:
    try:
        return len(next(csv.reader([line], delimiter=delimiter)))
    except (csv.Error, StopIteration):
        return 0


def choose_delimiter(text: str) -> str:
    """Comma if the first non-blank line has two comma fields, else tab if it
    has two tab fields, else comma."""
    for line in _LINE_BREAK.split(text):
        if line:
            if _split_fields(line, ",") >= 2:
                return ","
            if _split_fields(line, "\t") >= 2:
                return "\t"
            return ","
    return ","


def decode_delimited(data: bytes, encodings=DEFAULT_ENCODINGS) -> DelimitedResult:
    """Decode a delimited file of unknown encoding and delimiter.

    Blank lines are skipped, empty fields become null and every row is padded
    with nulls to the widest row. Fewer than two lines means no rows.
    """
    text, encoding, had_bom = decode_text(data, encodings)
    delimiter = choose_delimiter(text)
    records: list[list[str | None]] = []
    try:
        for rec in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, quotechar='"',
                              doublequote=True):
            if not rec:
                continue
            records.append([f if f != "" else None for f in rec])
    except csv.Error:
        records = []
    width = max((len(r) for r in records), default=0)
    lines = len(records)
    rows = [r + [None] * (width - len(r)) for r in records] if lines >= 2 else []
    return DelimitedResult(
        encoding=encoding,
        delimiter="comma" if delimiter == "," else "tab",
        had_bom=had_bom,
        lines=lines,
        width=width,
        rows=rows,
    )


# --------------------------------------------------------------------------- xlsx

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELL_REF = re.compile(r"^([A-Za-z]+)([0-9]+)$")


def render_number(value: float) -> str:
    """Whole numbers without a decimal point, others as the shortest round trip."""
    if value != value or value in (float("inf"), float("-inf")):
        return repr(value)
    if value.is_integer():
        return str(int(value))
    return repr(value)


def _column_index(letters: str) -> int:
    idx = 0
    for ch in letters.upper():
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(node) -> str:
    """The text of a cell, without the reading aids that spreadsheets keep beside it."""
    aids = {t for aid in node.iter(f"{{{_MAIN_NS}}}rPh") for t in aid.iter(f"{{{_MAIN_NS}}}t")}
    return "".join(t.text or "" for t in node.iter(f"{{{_MAIN_NS}}}t") if t not in aids)


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    names = set(zf.namelist())
    try:
        wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        sheets = wb.find(f"{{{_MAIN_NS}}}sheets")
        first = sheets[0]
        rid = first.get(f"{{{_REL_NS}}}id")
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{{{_PKG_REL_NS}}}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                path = target.lstrip("/") if target.startswith("/") else "xl/" + target
                if path in names:
                    return path
    except (KeyError, IndexError, TypeError, ElementTree.ParseError):
        pass
    candidates = sorted(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml"))
    if "xl/worksheets/sheet1.xml" in names:
        return "xl/worksheets/sheet1.xml"
    if candidates:
        return candidates[0]
    raise ValueError("workbook has no worksheet")


def decode_xlsx(data: bytes) -> DecodedTable | None:
    """Decode the first worksheet of an ``.xlsx`` workbook.

    Rows run from sheet row 1 to the last row holding a value, padded to the
    highest used column. Numbers become text (``6``, ``2026``, ``0.5``) and
    are flagged in ``is_num``. Returns None for anything that is not a
    readable workbook.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        sheet_path = _first_sheet_path(zf)
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.iter(f"{{{_MAIN_NS}}}si")]
        sheet = ElementTree.fromstring(zf.read(sheet_path))
    except (zipfile.BadZipFile, KeyError, ValueError, ElementTree.ParseError, OSError, EOFError):
        return None

    cells: dict[int, dict[int, tuple[str, bool]]] = {}
    next_row = 0
    for row in sheet.iter(f"{{{_MAIN_NS}}}row"):
        r_attr = row.get("r")
        row_no = int(r_attr) - 1 if r_attr and r_attr.isdigit() else next_row
        next_row = row_no + 1
        next_col = 0
        for c in row.findall(f"{{{_MAIN_NS}}}c"):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col_no = _column_index(m.group(1)) if m else next_col
            next_col = col_no + 1
            kind = c.get("t", "n")
            v = c.find(f"{{{_MAIN_NS}}}v")
            if kind == "inlineStr":
                is_node = c.find(f"{{{_MAIN_NS}}}is")
                if is_node is None:
                    continue
                value, numeric = _text_of(is_node), False
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                try:
                    value, numeric = shared[int(v.text)], False
                except (ValueError, IndexError):
                    continue
            elif kind == "b":
                value, numeric = ("TRUE" if v.text.strip() == "1" else "FALSE"), False
            elif kind in ("str", "e", "d"):
                value, numeric = v.text, False
            else:
                try:
                    value, numeric = render_number(float(v.text)), True
                except ValueError:
                    value, numeric = v.text, False
            cells.setdefault(row_no, {})[col_no] = (value, numeric)

    if not cells:
        return DecodedTable()
    height = max(cells) + 1
    width = max(max(r) for r in cells.values()) + 1
    table = DecodedTable()
    for r in range(height):
        row_cells = cells.get(r, {})
        table.rows.append([row_cells[c][0] if c in row_cells else None for c in range(width)])
        table.is_num.append([row_cells[c][1] if c in row_cells else False for c in range(width)])
    return table


# --------------------------------------------------------------------------- optional decoders

class DecoderMissing(Exception):
    """Raised when the library a format needs is not installed."""


# Table settings for ruled tables, then for text-aligned ones; tolerance 3.
PDF_RULED_SETTINGS = {
    "vertical_strategy": "lines", "horizontal_strategy": "lines",
    "snap_tolerance": 3, "intersection_tolerance": 3,
}
PDF_TEXT_SETTINGS = {
    "vertical_strategy": "text", "horizontal_strategy": "text",
    "snap_tolerance": 3, "intersection_tolerance": 3, "text_tolerance": 3,
}


def decode_pdf(data: bytes) -> list[DecodedTable]:
    """Extract tables page by page: ruled tables, or text-aligned ones for a
    page without ruled tables. Tables are numbered across pages."""
    try:
        import pdfplumber
    except ImportError as exc:
        raise DecoderMissing("pdfplumber") from exc
    tables: list[DecodedTable] = []
    with pdfplumber.open(io.BytesIO(data)) as pdf:
        for page_no, page in enumerate(pdf.pages, start=1):
            strategy = "lines"
            found = page.extract_tables(PDF_RULED_SETTINGS)
            if not found:
                strategy = "text"
                found = page.extract_tables(PDF_TEXT_SETTINGS)
            for raw in found or []:
                width = max((len(r) for r in raw), default=0)
                rows = [[c for c in r] + [None] * (width - len(r)) for r in raw]
                tables.append(DecodedTable(rows=rows, is_num=[[False] * width for _ in rows],
                                           page=page_no, strategy=strategy))
    return tables


def decode_xls(data: bytes) -> list[DecodedTable]:
    """Decode the first sheet of a legacy ``.xls`` workbook."""
    try:
        import xlrd
    except ImportError as exc:
        raise DecoderMissing("xlrd") from exc
    book = xlrd.open_workbook(file_contents=data, on_demand=True)
    sheet = book.sheet_by_index(0)
    table = DecodedTable()
    for r in range(sheet.nrows):
        row, flags = [], []
        for c in range(sheet.ncols):
            cell = sheet.cell(r, c)
            if cell.ctype in (xlrd.XL_CELL_NUMBER, xlrd.XL_CELL_DATE):
                row.append(render_number(float(cell.value)))
                flags.append(True)
            elif cell.ctype in (xlrd.XL_CELL_EMPTY, xlrd.XL_CELL_BLANK):
                row.append(None)
                flags.append(False)
            else:
                row.append(str(cell.value))
                flags.append(False)
        table.rows.append(row)
        table.is_num.append(flags)
    return [table]
