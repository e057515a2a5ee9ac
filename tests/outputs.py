"""Helpers for reading job outputs without Spark, as an external consumer would."""

from __future__ import annotations

import csv
import json
from pathlib import Path


def edition(root: Path | str) -> Path:
    """Return the path of the latest complete edition under an output directory."""
    return max(Path(root).glob("edition-*/_COMPLETE")).parent


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def read_json_records(directory: Path) -> list[dict]:
    lines = (
        line
        for path in sorted(directory.glob("part-*"))
        for line in path.read_bytes().splitlines()
    )
    return [json.loads(line, parse_constant=_reject_json_constant) for line in lines]


def read_csv_records(directory: Path) -> list[dict]:
    records = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records.extend(csv.DictReader(csv_file))
    return records
