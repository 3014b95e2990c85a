"""Helpers for building small input tables. All data is synthetic."""

import json
import os
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quarterhouse.layers.bronze import SERIES_COLUMNS
from quarterhouse.sources.inputs import SCHEMAS

HEADLINE_SERIES_ID = "PRS30006032"
NATIONAL_PATH = "population/population_data.json"
BASE_URL = "https://files.example"
DATA_HEADER = "series_id        \tyear\tperiod\t       value\tfootnote_codes"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TABLE_SCHEMAS = {
    **SCHEMAS,
    "raw_series": f"entry_id bigint, {' string, '.join(SERIES_COLUMNS)} string, landed_at timestamp_ntz",
    "raw_sectors": "sector_code string, sector_text string, display_level string, parent_code string",
    "raw_measures": "measure_code string, measure_name string, display_level string",
}
_ids = count(10**12)


class InputFolder:
    """A directory of Parquet input tables. Each table starts empty and gains one file per append."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._additions = count()
        self.add(**dict.fromkeys(_TABLE_SCHEMAS, []))

    def add(self, **tables: list[dict]) -> str:
        """Append rows to the given tables and return the directory path. Streams read the files in append order."""
        batch_id = next(self._additions)
        for name, rows in tables.items():
            schema = pa.schema(
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, _TABLE_SCHEMAS[name].split(", "))
            )
            temp_file = Path(self.path, f"{name}.parquet", "_draft")
            temp_file.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(pa.Table.from_pylist(rows, schema), temp_file)
            os.utime(temp_file, (10**9 + batch_id, 10**9 + batch_id))
            temp_file.rename(temp_file.with_name(f"part-{batch_id}.parquet"))
        return self.path


def at(time_or_offset: str | float) -> datetime:
    """Build a timestamp from an ISO string or an offset in minutes from 2025-04-01."""
    if isinstance(time_or_offset, str):
        return datetime.fromisoformat(time_or_offset)
    return datetime(2025, 4, 1) + timedelta(minutes=time_or_offset)


def observation(
    series_id, year, period, value, released="2021-01-01", landed=None, **overrides
) -> dict:
    """Build a raw observation row. ``line_id`` increases with each call."""
    string_fields = {
        name: None if field is None else str(field)
        for name, field in {"year": year, "value": value}.items()
    }
    timestamps = {"released_at": at(released), "landed_at": at(landed or released)}
    return (
        {
            "line_id": next(_ids),
            "series_id": series_id,
            "period": period,
            "delivery_id": 1,
        }
        | string_fields
        | timestamps
        | overrides
    )


def full_year_observations(series_id, year, values, **overrides) -> list[dict]:
    """Build a year's quarterly observations, skipping quarters whose value is None."""
    quarters = [
        (f"Q0{quarter}", value)
        for quarter, value in enumerate(values, 1)
        if value is not None
    ]
    return [
        observation(series_id, year, period, value, **overrides)
        for period, value in quarters
    ]


def series(
    series_id, sector=None, measure=None, landed="2021-01-01", **overrides
) -> dict:
    """Build a series metadata row. ``entry_id`` increases with each call, so later rows are newer entries."""
    codes = {"series_id": series_id, "sector_code": sector, "measure_code": measure}
    return {"entry_id": next(_ids), "landed_at": at(landed)} | codes | overrides


def sector(code, label, parent=None) -> dict:
    """Build a row for the sector lookup table."""
    return {"sector_code": code, "sector_text": label, "parent_code": parent}


def measure(code, label) -> dict:
    """Build a row for the measure lookup table."""
    return {"measure_code": code, "measure_name": label}


def schema_version(file_kind: str, version: int, *column_names: str) -> list[dict]:
    """Build one row per expected column of a schema version. A trailing ``!`` marks a column as required."""
    common_fields = {"file_kind": file_kind, "schema_version": version}
    return [
        common_fields
        | {
            "column_no": position,
            "column_name": name.rstrip("!"),
            "required": name.endswith("!"),
        }
        for position, name in enumerate(column_names, 1)
    ]


def landed(path: str, content: str) -> dict:
    """Build a landed file row that works for either source."""
    return {
        "file_path": path,
        "modified_at": at("2025-03-01"),
        "content": content,
        "body": content,
    }


def directory_page(*hrefs: str) -> str:
    """Build an HTML directory listing with one link per href."""
    return (
        "<html><pre>"
        + "".join(f'<a href="{href}">link</a><br>' for href in hrefs)
        + "</pre></html>"
    )


def listing(
    listing_id: int, folder: str, html: str | None, when=0, status=200, url=None
) -> dict:
    """Build a directory listing response row."""
    request = {
        "listing_id": listing_id,
        "folder": folder,
        "url": url or f"{BASE_URL}/pub/time.series/{folder}/",
    }
    return request | {"fetched_at": at(when), "http_status": status, "html": html}


def file_response(
    listing_id: int, path: str, body: str | None, when=0, **overrides
) -> dict:
    """Build a file response row, defaulting to HTTP 200 and the correct content length."""
    request = {
        "response_id": next(_ids),
        "listing_id": listing_id,
        "file_path": path,
        "fetched_at": at(when),
    }
    length = None if body is None else str(len(body.encode()))
    return (
        request
        | {
            "head_status": 200,
            "content_length": length,
            "get_status": 200,
            "body": body,
        }
        | overrides
    )


def record(year, population, nation_id="N1", nation="Northland") -> dict:
    """Build a population record."""
    return {
        "Nation ID": nation_id,
        "Nation": nation,
        "Year": year,
        "Population": population,
    }


def document(*records, indent=None, **page) -> str:
    """Serialize population records as a JSON document."""
    return json.dumps({"annotations": {}, "page": page, "data": records}, indent=indent)


def population_response(path: str, body: str | None, when=0, status=200) -> dict:
    """Build a population response row."""
    return {
        "response_id": next(_ids),
        "file_path": path,
        "fetched_at": at(when),
        "http_status": status,
        "body": body,
    }
