"""Builders for small input tables. All names, addresses and values are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from granary.models.boosting import BoostingConfig
from granary.models.forest import ForestConfig
from granary.sources.tables import SCHEMAS

# Two hours before daylight saving time starts in New York.
START = datetime(2026, 3, 8)
DATA_MEMBER = "All_Data_(Normalized).csv"
HEADER = (
    "Area Code",
    "Area Code (M49)",
    "Area",
    "Item Code",
    "Item",
    "Element Code",
    "Year",
    "Value",
    "Flag",
    "Note",
)
# For tests that exercise the model pipeline rather than model accuracy.
FAST_BOOSTING_PARAMS = BoostingConfig(rounds=4, rate=0.3, depth=3, leaf_rows=15)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the table's declared schema. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables not provided are written empty."""
    table_names = (
        "observation dim_area dim_item domain_specs staged_rows landed_archives release_pins catalogue_docs "
        "geo_lookup flag_legend publication_drafts publish_allowlist"
    )
    for name in table_names.split():
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_fact(
    series: str, area_code: int, year: int, value: float | None, flag: str | None = "A"
) -> dict:
    """Build a fact table row. ``series`` has the format ``domain/item/element``."""
    domain, item, element = series.split("/")
    key = {
        "domain": domain,
        "area_code": area_code,
        "item_code": item,
        "element_code": int(element),
        "year": year,
    }
    return {**key, "year_label": str(year), "value": value, "flag": flag}


def area(
    area_code: int, name: str, region: str | None = None, **overrides: object
) -> dict:
    default_flags = dict.fromkeys(("is_aggregate", "is_ldc", "is_lldc", "is_sids"), 0)
    return {
        "area_code": area_code,
        "area": name,
        "region": region,
        **default_flags,
        **overrides,
    }


def make_item(domain: str, code: str) -> dict:
    return {"domain": domain, "item_code": code, "item": f"{domain} item {code}"}


def make_domain_spec(
    domain: str, elements: Sequence[int] = (), load_order: int = 1, **overrides: object
) -> dict:
    defaults = {
        "domain": domain,
        "load_order": load_order,
        "domain_name": domain.title(),
        "item_col": "Item",
    }
    return {**defaults, "elements": list(elements), **overrides}


def make_staged_row(row_id: int, **overrides: object) -> dict:
    """Build a staging row from valid defaults and any ``overrides``."""
    defaults = {
        "domain": "QCL",
        "area_code": "2",
        "item_code": "15",
        "element_code": "5510",
        "year_label": "2020",
    }
    return {
        "row_id": row_id,
        "sent_at": START + timedelta(minutes=row_id),
        **defaults,
        "value": "1",
        "flag": "A",
        **overrides,
    }


def make_csv_text(records: Iterable[Sequence], header: Sequence[str] = HEADER) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *records])
    return buffer.getvalue()


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_download(
    archive_id: int,
    content: bytes | None,
    file_name: str | None = None,
    hour: int = 0,
    **overrides: object,
) -> dict:
    file_name = file_name or f"qcl_{archive_id}.zip"
    source_metadata = {
        "domain": "QCL",
        "file_name": file_name,
        "source_url": f"https://example.org/{file_name}",
    }
    return {
        "archive_id": archive_id,
        **source_metadata,
        "downloaded_at": START + timedelta(hours=hour),
        "content": content,
        **overrides,
    }


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def make_pin(file_name: str, content: bytes) -> dict:
    pinned_at = datetime(2025, 1, 1, microsecond=123456)
    return {
        "file_name": file_name,
        "sha256": sha256(content),
        "size_bytes": len(content),
        "pinned_at": pinned_at,
    }
