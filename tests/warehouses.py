"""Synthetic warehouse tables covering query edge cases: missing values, zeros, ties, orphan keys and dirty data."""

from __future__ import annotations

import random
from collections.abc import Iterator

from granary.warehouse import codes, measures
from tests.inputs import area, make_fact, make_item, make_domain_spec, make_staged_row

YEARS = (1961, 1962, 1975, *range(1990, 2026))
COUNTRIES = (*range(1, 23), 214, 3_000_000_001)
FORMER_STATE, UNKNOWN_AREA = 228, 999
# Area codes whose series are all degenerate: linear, constant and zero, respectively.
STRAIGHT, CONSTANT, ZERO = 1, 2, 3


def _generate_series() -> Iterator[tuple[str, float]]:
    """Yield each series key with the typical magnitude of its values."""
    for crop in (codes.CEREALS, *codes.STAPLE_CEREALS, "402b", "999"):
        yield from (
            (f"QCL/{crop}/5510", 3e7),
            (f"QCL/{crop}/5312", 2e6),
            (f"QCL/{crop}/5412", 4000),
        )
    yield from (
        (f"QCL/{product}/5510", 3e7)
        for product in ("1035", "1765", "1780", "1806", "1808")
    )
    yield from (
        ("QCL/866/5111", 1e6),
        ("QCL/1057/5112", 1e4),
        ("QCL/1057/5111", 1e7),
        ("QCL/15/5320", 10),
    )
    yield from (
        (f"OA/{population_item}/{element}", 2000)
        for population_item in ("3010", "3011")
        for element in (511, 512, 561)
    )
    yield from (
        (f"PP/{staple}/5532", 200)
        for staple in (*codes.STAPLE_CEREALS, codes.COW_MILK, "999")
    )
    yield from (
        ("FS/210041/6132", 15),
        ("FS/1/6121", 5),
        ("RL/1/5110", 5),
        ("ET/7001/7271", 1),
        ("GT/1/723113", 5),
    )
    magnitudes = {"gdp_cap_ppp": 20_000, "pou_pct": 12, "n_kg_per_ha": 100}
    for name, measure in measures.MEASURES.items():
        if measure.domain != "QCL" and name not in measures.SUBJECTS:
            for code in measure.items:
                yield f"{measure.domain}/{code}/{(measure.elements or (6121,))[0]}", magnitudes.get(
                    name, 60
                )


def _facts(rng: random.Random) -> Iterator[dict]:
    for area_code in (*codes.REGIONS, 351, *COUNTRIES, FORMER_STATE, UNKNOWN_AREA):
        trend_fn = {
            STRAIGHT: lambda year: (year - 1950) / 64,
            CONSTANT: lambda _: 1,
            ZERO: lambda _: 0,
        }.get(area_code)
        for series, magnitude in _generate_series():
            last_year = rng.choice((1900, 2008, 2023, *[2025] * 12))
            for year in YEARS:
                flag = rng.choice(("A", "A", "E", "I", "X", "a", " A", "", None))
                if trend_fn:
                    yield make_fact(
                        series, area_code, year, magnitude * trend_fn(year), flag
                    )
                elif year <= last_year and rng.random() < 0.9:
                    factor = rng.choices(
                        (0, -0.5, 1, rng.randrange(16, 256) / 128), (2, 1, 6, 40)
                    )[0]
                    yield make_fact(series, area_code, year, magnitude * factor, flag)


def _generate_areas(rng: random.Random) -> Iterator[dict]:
    for code, name in zip(
        (*codes.REGIONS[:-1], 351), ("World", *codes.CONTINENT_NAMES[:-1], "Union")
    ):
        yield area(code, name, is_aggregate=1)
    yield area(FORMER_STATE, "Old Kingdom")
    for code in COUNTRIES:
        name = rng.choice(
            ("Twin", "Île d'Or", 'The "Free" Coast', "Upland, Union of", " padded ")
        )
        flags = {flag: rng.randrange(2) for flag in ("is_ldc", "is_sids")}
        region = "Oceania" if code == 214 else rng.choice(codes.CONTINENT_NAMES[:-1])
        yield area(code, name, region, subregion=rng.choice(("North", None)), **flags)


def _generate_staged_rows(rng: random.Random) -> Iterator[dict]:
    """Yield deliberately dirty staging records. Each field maps to (typical values, edge-case values)."""
    fields = {
        "domain": (("QCL", "ET", "GT", "PP"), ("ZZ", "qcl")),
        "area_code": (
            ("2", "3", "4", "214", "5000", "3000000001"),
            (" 2", "002", "+2", "2.0", "2\n", "9" * 20, "", None),
        ),
        "m49_code": (("'004", "8", "1234"), (" ' 12", "'", "", None)),
        "area": (("First", "Second"), (None,)),
        "item_code": (("15", "56"), (" 15 ", "015", " ", None)),
        "item": (("One", "Two"), (None,)),
        "months_code": (("7020", "7021"), ("7021 ", "", None)),
        "months": (("Year", "Annual"), (None,)),
        "element_code": (
            ("5510", "5532", "7271"),
            ("05510", "5510 ", "e5", "-1", "99999999999", None),
        ),
        "year_label": (
            ("2020", "2021", "2019-2021"),
            ("2019/20", " 1999 ", "2020-21", "1960", "2026", "n.d.", "999", None),
        ),
        "source_code": (("3050",), (" 3050", "03050", "3077", None)),
        "value": (
            ("200", "3e7", "0", "12.5"),
            (
                "-.5",
                "+5.",
                " 7 ",
                "1e999",
                "NaN",
                "12F",
                "0x1p3",
                "1,2",
                "<2",
                "",
                None,
            ),
        ),
        "flag": (("A", "E"), (" M ", "m", "O", "", None)),
        "note": ((None,), ('a "b",\nc',)),
    }
    for row_id in rng.sample(range(1, 5000), 1500):
        yield make_staged_row(
            row_id,
            **{
                name: rng.choice(values[rng.random() < 0.15])
                for name, values in fields.items()
            },
        )


def _generate_invalid_drafts() -> Iterator[dict]:
    """Yield draft records for deliberately invalid publication payloads."""
    public_meta = '{"data_classification": "public"}'
    payloads = {
        1: [
            ("meta", public_meta),
            ("risk", '{"area": "A", "yield_x": {"secret": 1}}'),
            ("panel", "not checked"),
        ],
        2: [
            ("meta", '{"data_classification": "Public"}'),
            ("risk", '{"Area": 1, " area": null}'),
            ("extra", "{}"),
        ],
        3: [
            ("risk", '{"\\u0061rea": 1, "phone": 2}'),
            ("risk", '{"phone": 3}'),
            ("risk", '{"area": '),
            ("risk", None),
        ],
        4: [
            ("meta", public_meta),
            ("meta", public_meta[:-1]),
            ("meta", f"[{public_meta}]"),
            ("risk", "[1]"),
            ("risk", '{"area": 1} x'),
        ],
    }
    records = [
        (payload_id, *record)
        for payload_id, records in payloads.items()
        for record in records
    ]
    for record_id, (payload_id, block, record_json) in enumerate(records):
        yield from [
            {
                "record_id": record_id,
                "payload_id": payload_id,
                "block": block,
                "record_json": record_json,
            }
        ] * 2


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case records, keyed by table name."""
    rng = random.Random(7)
    items = sorted({tuple(series.split("/")[:2]) for series, _ in _generate_series()})
    geo_rows = [
        ("4", "Asia", "x"),
        ("004", "Europe", ""),
        ("008", "  ", " "),
        ("1234", "Africa", None),
        (None, "Asia", "x"),
    ]
    legend_rows = [
        ("QCL", " A ", "Official"),
        ("QCL", "A", "Again"),
        ("QCL", None, "Unmarked"),
        ("QCL", "E", None),
        ("FS", "X", "Other"),
    ]
    return {
        "observation": list(_facts(rng)),
        "dim_area": list(_generate_areas(rng)),
        "dim_item": [
            make_item(domain, code) for domain, code in items if code != "999"
        ],
        "domain_specs": [
            make_domain_spec("QCL", [5510, 5532], load_order=2),
            make_domain_spec("ET", [], load_order=1, item_col="Months"),
            make_domain_spec("GT", [7271], load_order=3, source_code="3050"),
            make_domain_spec("PP", [5532], load_order=4, months_code="7021"),
            make_domain_spec("NONE", [1], load_order=5),
        ],
        "staged_rows": list(_generate_staged_rows(rng)),
        "geo_lookup": [
            {
                "line_no": line_no,
                "m49_code": code,
                "region": region,
                "iso3": "ABC",
                "ldc": ldc_flag,
            }
            for line_no, (code, region, ldc_flag) in enumerate(geo_rows)
        ],
        "flag_legend": [
            dict(zip(("line_no", "domain", "flag", "description"), (line_no, *row)))
            for line_no, row in enumerate(legend_rows)
        ],
        "publication_drafts": list(_generate_invalid_drafts()),
        "publish_allowlist": [
            {"block": "meta"},
            {"block": "panel"},
            {"block": "risk", "allowed_fields": ["area"], "allowed_prefix": "yield_"},
        ],
    }
