"""Default build configuration, used to seed config tables that a team can then edit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from granary.operators.sets import create_literal_df
from granary.sources.tables import SCHEMAS, has_table, write_table


@dataclass(frozen=True)
class DomainSpec:
    """Load filters for one source. Empty ``elements`` keeps all elements; any code that is set must match exactly."""

    name: str
    elements: Sequence[int] = ()
    item_col: str = "Item"
    source_code: str | None = None
    months_code: str | None = None


# The nine standard sources in load order, with the publisher's codes for the elements to load.
STANDARD_DOMAINS = {
    "QCL": DomainSpec(
        "Crops and livestock",
        (
            5111,
            5112,
            5114,
            5312,
            5313,
            5318,
            5320,
            5321,
            5412,
            5413,
            5417,
            5424,
            5510,
            5513,
        ),
    ),
    "FS": DomainSpec("Food security", (6121, 6123, 6124, 6126, 6128, 6132, 6173)),
    "RFN": DomainSpec("Fertilizer", (5157, 5159, 5172, 5173, 5510, 5610, 5910)),
    "RL": DomainSpec("Land use", (5110, 7208, 7209, 7210, 7252, 7277, 7278, 72151)),
    "ET": DomainSpec("Temperature change", (6078, 7271), item_col="Months"),
    "GT": DomainSpec("Emissions", (7225, 7230, 7273, 723113), source_code="3050"),
    "OA": DomainSpec("Population", (511, 512, 513, 551, 561)),
    "PP": DomainSpec("Producer prices", (5530, 5532), months_code="7021"),
    "CAHD": DomainSpec("Cost of a healthy diet", (6121, 6132, 6226)),
}

# Dashboard blocks, and the allowlist of publishable fields for blocks that hold plain records. Fields are listed
# explicitly rather than derived from table schemas, so a new column is not published until it is added here.
UNCHECKED_BLOCKS = (
    "meta",
    "indicators",
    "panel",
    "crops",
    "answers",
    "metrics",
    "yield_test",
)
ALLOWED_FIELDS = {
    "areas": (
        "area_code",
        "area",
        "iso3",
        "region",
        "subregion",
        "is_aggregate",
        "is_ldc",
        "is_lldc",
        "is_sids",
    ),
    "manifest": (
        "domain",
        "name",
        "source_file",
        "source_url",
        "sha256",
        "server_last_modified",
        "catalogue_date_update",
        "downloaded_at",
        "rows_raw",
        "rows_loaded",
        "rows_dropped_filter",
        "rows_dropped_missing",
        "rows_dropped_invalid",
        "rows_dropped_dupe",
    ),
    "dq": ("domain", "check_name", "status", "observed", "threshold", "detail"),
    "flags": ("domain", "flag", "description", "n"),
    "forecasts": (
        "area",
        "region",
        "year",
        "yield_last_t_ha",
        "cereal_area_ha",
        "forecast_t_ha",
        "change_pct",
    ),
    "risk": ("area", "region", "year", "observed_pou_pct", "risk_score"),
    "typology": (
        "area_code",
        "area",
        "region",
        "cluster",
        "cluster_name",
        "pc1",
        "pc2",
        "cereal_yield_t_ha",
        "n_kg_per_ha",
        "cereal_kg_per_cap",
        "cereal_import_dep_pct",
        "pou_pct",
        "obesity_pct",
        "agrifood_t_per_cap",
        "urban_share",
        "log_gdp_cap",
        "forest_share",
        "cropland_share",
        "unaffordable_pct",
    ),
    "projections": ("region", "year", "projected_mt", "lower_mt", "upper_mt"),
}


def write_standard_configuration(spark: SparkSession, data_dir: str) -> list[str]:
    """Create any missing spec, allowlist, pin and catalogue tables in ``data_dir``, and return their names.

    The pin and catalogue tables are created empty.
    """
    seed_rows = {
        "domain_specs": [
            (
                domain,
                load_order,
                spec.name,
                spec.item_col,
                spec.elements,
                spec.source_code,
                spec.months_code,
            )
            for load_order, (domain, spec) in enumerate(
                STANDARD_DOMAINS.items(), start=1
            )
        ],
        "publish_allowlist": [
            *((block, None, None) for block in UNCHECKED_BLOCKS),
            *((block, fields, None) for block, fields in ALLOWED_FIELDS.items()),
        ],
        "release_pins": [],
        "catalogue_docs": [],
    }
    missing_tables = [
        name for name in seed_rows if not has_table(spark, data_dir, name)
    ]
    for name in missing_tables:
        write_table(
            create_literal_df(spark, seed_rows[name], SCHEMAS[name]), data_dir, name
        )
    return missing_tables
