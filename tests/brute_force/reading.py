"""In-memory input tables and pure-Python readers for CSV files and worksheets."""

import copy
import csv
import io
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq

from loanlake.verification import get_equivalent_sql
from tests.support.tables import SCHEMAS

NOW = datetime(2024, 7, 1, 12)
TODAY = date(2024, 7, 1)

csv.field_size_limit(1 << 30)


class Warehouse:
    """All input tables in a directory, exposed as row lists and DuckDB views."""

    def __init__(self, folder):
        self._database = duckdb.connect()
        for name in SCHEMAS:
            path = f"{folder}/{name}.parquet"
            rows = pq.read_table(path).to_pylist()
            setattr(self, name, [SimpleNamespace(**row) for row in rows])
            self._database.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        sheets = defaultdict(dict)
        for row in sorted(self.sheet_rows, key=lambda row: (row.sheet_no, row.row_no)):
            _, rows = sheets[row.file_id].setdefault(row.sheet_no, (row.sheet_name, {}))
            rows[row.row_no] = row.cells
        self.stored_files.sort(key=lambda file: (file.updated_at, file.file_id))
        for file in self.stored_files:
            file.id, file.path = file.file_id, file.file_path
            file.directory, _, file.name = file.path.rpartition("/")
            file.sheets = list(sheets[file.id].values())

    def files(self, pattern, current=False):
        """Return files whose path matches ``pattern``, oldest first."""
        matches = [
            file for file in self.stored_files if re.search(pattern, file.path, re.S)
        ]
        latest = {(file.bucket_name, file.path): file for file in matches}
        return [f for f in matches if not current or latest[f.bucket_name, f.path] is f]

    def announced(self):
        finalized_ids = {
            e.file_id for e in self.file_events if e.event_type == "OBJECT_FINALIZE"
        }
        view = copy.copy(self)
        view.stored_files = [
            file for file in self.stored_files if file.id in finalized_ids
        ]
        return view

    def sql(self, job):
        return self._database.execute(get_equivalent_sql()[job]).fetchall()


def regex_extract(pattern, text):
    match = re.search(pattern, text)
    return match and match[1 if match.re.groups else 0]


def parse_datetime(text, date_format):
    """Parse text using ``y``, ``M``, ``d`` and ``HHmmss`` tokens; return ``None`` if invalid."""
    tokens = {
        "yyyy": r"(?P<Y>\d{4})",
        "yy": r"(?P<y>\d\d)",
        "MMM": r"(?P<b>[A-Za-z]{3})",
        "MM": r"(?P<m>\d\d)",
        "M": r"(?P<m>\d\d?)",
        "dd": r"(?P<d>\d\d)",
        "d": r"(?P<d>\d\d?)",
        "HHmmss": r"(?P<H>\d\d)(?P<M>\d\d)(?P<S>\d\d)",
    }
    pattern = re.sub(
        "|".join(tokens), lambda token: tokens[token[0]], re.escape(date_format)
    )
    match = re.fullmatch(pattern, text or "")
    if not match:
        return None
    parts = match.groupdict()
    if "y" in parts:
        parts["Y"] = "20" + parts.pop("y")
    try:
        return datetime.strptime(
            " ".join(parts.values()), " ".join(f"%{key}" for key in parts)
        )
    except ValueError:
        return None


def parse_date(text, date_format):
    timestamp = parse_datetime(text, date_format)
    return timestamp and timestamp.date()


def number(text):
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or "") else None


class Table:
    def __init__(self, header, records):
        self.raw = list(header)
        name_counts = Counter()
        self.names = []
        for position, cell in enumerate(header):
            name = cell or f"Unnamed: {position}"
            self.names.append(
                f"{name}.{name_counts[name]}" if name_counts[name] else name
            )
            name_counts[name] += 1
        self.records = [
            (list(cells) + [None] * len(header))[: len(header)] for cells in records
        ]

    def take(self, positions):
        projected = copy.copy(self)
        projected.raw, projected.names, *projected.records = (
            [cells[position] for position in positions]
            for cells in (self.raw, self.names, *self.records)
        )
        return projected

    def keep(self, predicate):
        return self.take(
            [position for position, name in enumerate(self.names) if predicate(name)]
        )

    def filled(self):
        positions = range(len(self.names))
        return self.take(
            [p for p in positions if any(r[p] is not None for r in self.records)]
        )

    def rename(self, rename_fn):
        renamed = copy.copy(self)
        renamed.names = [rename_fn(name) for name in self.names]
        return renamed

    def cleaned(self, rename_fn=None):
        filtered = self.keep(
            lambda name: name[0].isalpha() or name[0] in "0123456789_#$!@%&"
        )
        return filtered.rename(rename_fn or safe)

    def columns(self, *names):
        return [
            [
                cells[self.names.index(name)] if name in self.names else None
                for name in names
            ]
            for cells in self.records
        ]

    def rows(self, *metadata, null=None):
        return [
            (*metadata, self.names, [null if cell is None else cell for cell in cells])
            for cells in self.records
        ]


def read_csv(content, encoding="utf-8", skip_overlong=False):
    try:
        text = content.removeprefix(b"\xef\xbb\xbf").decode(encoding)
        header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    except (AttributeError, ValueError):
        return None
    valid_records = [cells for cells in records if len(cells) <= len(header)]
    if len(valid_records) < len(records) and not skip_overlong:
        return None
    return Table(header, [[cell or None for cell in cells] for cells in valid_records])


def read_sheet(file, *names, is_header=lambda row_no, cells: True):
    """Read the first existing sheet in ``names``, or the first sheet if no names are given."""
    matches = [
        rows for name in names for sheet_name, rows in file.sheets if sheet_name == name
    ]
    rows = next(iter(matches if names else [rows for _, rows in file.sheets]), {})
    header_row_no = next(
        (row_no for row_no, cells in rows.items() if is_header(row_no, cells)), None
    )
    if header_row_no is None:
        return None
    data_rows = [cells for row_no, cells in rows.items() if row_no > header_row_no]
    return Table(
        rows[header_row_no], [cells for cells in data_rows if set(cells) - {None}]
    )


def prefix_leading_digit(name):
    return "_" + name if re.match("[0-9]", name) else name


def safe(name):
    return prefix_leading_digit(name).replace(".", "_")


def snake(name):
    chars = [char for char in name if char.isascii() and char.isalnum()]
    return "".join(
        f"_{c}" if i and c.isupper() else c for i, c in enumerate(chars)
    ).lower()


def squeezed(name):
    return prefix_leading_digit(name.replace(" ", "").replace(".", ""))


def normal(name):
    return re.sub("[\n ]", "_", name.replace("#", "").strip()).lower()
