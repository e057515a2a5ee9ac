"""Measure definitions for area-by-year panels: fact filters for base measures and formulas for derived measures."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from granary.warehouse import codes


@dataclass(frozen=True)
class Measure:
    """A base measure, defined by a filter on domain, items and elements. An empty tuple matches every code."""

    domain: str
    items: tuple[str, ...] = ()
    elements: tuple[int, ...] = ()
    scale: float = 1

    @property
    def condition(self) -> str:
        """The SQL predicate that selects this measure's facts."""
        predicates = [f"domain = {self.domain!r}"]
        for column, values in (
            ("element_code", self.elements),
            ("item_code", self.items),
        ):
            if values:
                predicates.append(f"{column} IN ({', '.join(map(repr, values))})")
        return " AND ".join(predicates)


def build_measures_predicate(measures: Iterable[Measure]) -> str:
    """Build a SQL predicate matching any of the measures, merging item lists that share a domain and elements."""
    item_lists: dict[tuple[str, tuple[int, ...]], list[tuple[str, ...]]] = {}
    for measure in measures:
        item_lists.setdefault((measure.domain, measure.elements), []).append(
            measure.items
        )
    merged = (
        Measure(domain, sum(item_filters, ()) if all(item_filters) else (), elements)
        for (domain, elements), item_filters in item_lists.items()
    )
    return " OR ".join(f"({measure.condition})" for measure in merged)


def _build_item_measures(
    domain: str, elements: tuple[int, ...], **items: str
) -> dict[str, Measure]:
    return {name: Measure(domain, (item,), elements) for name, item in items.items()}


# The dictionaries below map each measure to the publisher's item and element codes.

CROP = {
    "area_harvested_ha": Measure("QCL", elements=(codes.HECTARES,)),
    "yield_kg_ha": Measure("QCL", elements=(codes.KG_PER_HECTARE,)),
    "production_t": Measure("QCL", elements=(codes.TONNES,)),
}

COMMODITIES = {
    **_build_item_measures(
        "QCL",
        (codes.HECTARES,),
        cereal_area_ha=codes.CEREALS,
        wheat_area_ha=codes.WHEAT,
    ),
    **_build_item_measures(
        "QCL",
        (codes.KG_PER_HECTARE,),
        cereal_yield_kg_ha=codes.CEREALS,
        wheat_yield_kg_ha=codes.WHEAT,
    ),
    **_build_item_measures(
        "QCL",
        (codes.TONNES,),
        cereal_production_t=codes.CEREALS,
        meat_production_t=codes.MEAT,
        milk_production_t=codes.MILK,
        pig_meat_t=codes.PIG_MEAT,
        poultry_meat_t=codes.POULTRY_MEAT,
    ),
}

# Population is published in thousands.
POPULATION = {
    "population": Measure("OA", elements=(511,), scale=1000),
    "rural_population": Measure("OA", elements=(551,), scale=1000),
    "urban_population": Measure("OA", elements=(561,), scale=1000),
}

FOOD_SECURITY = _build_item_measures(
    "FS",
    (),
    pou_pct="210041",
    undernourished_m="210011",
    pou_annual_pct="210040",
    undernourished_annual_m="210010",
    des_adequacy_pct="21010",
    des_kcal="22000",
    protein_g="21013",
    animal_protein_g="21014",
    cereal_share_pct="21012",
    fies_mod_sev_pct="210091",
    fies_mod_sev_f_pct="210091F",
    fies_mod_sev_m_pct="210091M",
    fies_severe_pct="210401",
    gdp_cap_ppp="22013",
    cereal_import_dep_pct="21035",
    published_irrigation_pct="21034",
    food_import_share_pct="21033",
    stunting_pct="21025",
    overweight_u5_pct="21041",
    obesity_pct="21042",
    anemia_pct="21043",
    water_basic_pct="21047",
    sanitation_basic_pct="21048",
    supply_variability_kcal="21031",
)

LAND = _build_item_measures(
    "RL",
    (5110,),
    land_area_kha="6601",
    agri_land_kha="6610",
    cropland_kha="6620",
    arable_kha="6621",
    perm_crops_kha="6650",
    pastures_kha="6655",
    forest_kha="6646",
    irrigated_equipped_kha="6690",
    organic_agri_kha="6671",
)

FERTILIZER = {
    **_build_item_measures(
        "RFN", (5157,), n_use_t="3102", p2o5_use_t="3103", k2o_use_t="3104"
    ),
    **_build_item_measures(
        "RFN", (5159,), n_kg_per_ha="3102", p2o5_kg_per_ha="3103", k2o_kg_per_ha="3104"
    ),
}

# Item 7020 is the whole year; the other items of this domain are single months.
TEMPERATURE = {
    "temp_change_c": Measure("ET", ("7020",), (7271,)),
    "temp_change_sd": Measure("ET", ("7020",), (6078,)),
}

EMISSIONS = _build_item_measures(
    "GT",
    (723113,),
    agrifood_kt_co2eq="6518",
    farm_gate_kt_co2eq="6996",
    land_use_change_kt_co2eq="6516",
    pre_post_kt_co2eq="6517",
    all_sectors_kt_co2eq="6825",
    enteric_kt_co2eq="5058",
    manure_mgmt_kt_co2eq="5059",
    rice_kt_co2eq="5060",
    synthetic_fert_kt_co2eq="5061",
)

HEALTHY_DIET = {
    "cohd_ppp_per_day": Measure("CAHD", ("70040", "70043"), (6226,)),
    "unaffordable_pct": Measure("CAHD", ("7005",), (6121,)),
    "unaffordable_m": Measure("CAHD", ("7006",), (6132,)),
}

# Presence indicators: non-null exactly when an area-year has any fact for the subject, including facts not listed
# above. The values themselves are not meaningful.
SUBJECTS = {
    "any_cereal": Measure(
        "QCL", (codes.CEREALS,), (codes.HECTARES, codes.KG_PER_HECTARE, codes.TONNES)
    ),
    "any_population": Measure("OA"),
    "any_food_security": Measure("FS"),
    "any_land": Measure("RL", elements=(5110,)),
    "any_fertilizer": Measure("RFN"),
    "any_temperature": Measure("ET", ("7020",)),
    "any_emissions": Measure("GT", elements=(723113,)),
    "any_healthy_diet": Measure("CAHD"),
}

MEASURES = {
    **COMMODITIES,
    **POPULATION,
    **FOOD_SECURITY,
    **LAND,
    **FERTILIZER,
    **TEMPERATURE,
    **EMISSIONS,
    **HEALTHY_DIET,
    **SUBJECTS,
}

# Treat a missing permanent crop area as zero.
_IRRIGABLE_KHA = "arable_kha + coalesce(perm_crops_kha, 0)"

# Derived measures, as SQL over base measures of the same area and year. A null input or zero divisor yields null.
FORMULAS = {
    "cereal_production_mt": "cereal_production_t / 1e6",
    "cereal_area_mha": "cereal_area_ha / 1e6",
    "cereal_yield_t_ha": "cereal_yield_kg_ha / 1000",
    "cereal_kg_per_cap": "try_divide(1000 * cereal_production_t, population)",
    "meat_production_mt": "meat_production_t / 1e6",
    "milk_production_mt": "milk_production_t / 1e6",
    "population_m": "population / 1e6",
    "log_population": "ln(population)",
    "log_gdp_cap": "ln(gdp_cap_ppp)",
    "urban_share": "try_divide(urban_population, population)",
    "urban_share_pct": "try_divide(100 * urban_population, population)",
    "cropland_share": "try_divide(cropland_kha, land_area_kha)",
    "cropland_share_pct": "try_divide(100 * cropland_kha, land_area_kha)",
    "forest_share": "try_divide(forest_kha, land_area_kha)",
    "forest_share_pct": "try_divide(100 * forest_kha, land_area_kha)",
    "pasture_share_pct": "try_divide(100 * pastures_kha, land_area_kha)",
    "irrigation_share": f"try_divide(irrigated_equipped_kha, {_IRRIGABLE_KHA})",
    "irrigation_share_pct": f"try_divide(100 * irrigated_equipped_kha, {_IRRIGABLE_KHA})",
    "organic_share_pct": "try_divide(100 * organic_agri_kha, agri_land_kha)",
    "agri_ha_per_cap": "try_divide(1000 * agri_land_kha, population)",
    "agrifood_mt_co2eq": "agrifood_kt_co2eq / 1000",
    "farm_gate_mt_co2eq": "farm_gate_kt_co2eq / 1000",
    "agrifood_t_per_cap": "try_divide(1000 * agrifood_kt_co2eq, population)",
    "farm_gate_t_per_cap": "try_divide(1000 * farm_gate_kt_co2eq, population)",
    "agrifood_share_pct": "try_divide(100 * agrifood_kt_co2eq, all_sectors_kt_co2eq)",
}


def resolve_base_measures(names: Iterable[str]) -> dict[str, Measure]:
    """Return the base measures needed to compute the given base or derived measures."""
    base_measures = {}
    for name in names:
        if name in FORMULAS:
            base_measures |= {
                token: MEASURES[token]
                for token in re.findall(r"\w+", FORMULAS[name])
                if token in MEASURES
            }
        else:
            base_measures[name] = MEASURES[name]
    return base_measures
