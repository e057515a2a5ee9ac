"""Registry of analytical questions. To add one, implement its query and findings function and register them here."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from granary.functions.aggregates import correlation_sql
from granary.operators.latest import filter_latest_period
from granary.operators.sets import union_all
from granary.questions import (
    climate,
    composite,
    findings,
    food_security,
    land,
    people,
    production,
)
from granary.warehouse import Warehouse, codes, warehouse_query
from granary.warehouse.measures import HEALTHY_DIET
from granary.warehouse.star import WarehouseQuery
from granary.workspace import run_in_parallel, materialize


@dataclass(frozen=True)
class Question:
    """An analytical question with its query, findings function and headline SQL aggregates.

    The aggregates run over the query result or, if set, over the output of ``headline_rows(answer, wh)``. ``subject``
    is an additional aggregate that labels the entity they describe. Headlines of ``featured`` questions are intended
    for a front page.
    """

    title: str
    query: WarehouseQuery
    draw_findings: Callable[[DataFrame, Warehouse], Iterable[DataFrame]]
    headlines: Mapping[str, str]
    featured: bool = False
    subject: str = "string(NULL)"
    headline_rows: Callable[[DataFrame, Warehouse], DataFrame] | None = None

    @property
    def name(self) -> str:
        """The name of the query."""
        return self.query.__name__

    @property
    def theme(self) -> str:
        """The name of the module that defines the query."""
        return self.query.__module__.rpartition(".")[2]

    def summary(self, answer: DataFrame, wh: Warehouse) -> DataFrame:
        """Return one row with the result's row count, the subject and the headline metrics, in that order."""
        headline_exprs = (
            f"double({aggregate})" for aggregate in self.headlines.values()
        )
        if self.headline_rows is None:
            return answer.selectExpr("count(*)", self.subject, *headline_exprs)
        return self.headline_rows(answer, wh).selectExpr(
            f"{answer.count()}L", self.subject, *headline_exprs
        )

    def findings(self, answer: DataFrame, wh: Warehouse) -> DataFrame:
        """Return the findings for a query result as ``metric, subject, value`` rows, dropping missing values."""
        return union_all(self.draw_findings(answer, wh)).dropna(subset=["value"])


def _latest_aggregates(**measures: str) -> dict[str, str]:
    return {
        "latest_year": "max(year)",
        **{name: f"max_by({measure}, year)" for name, measure in measures.items()},
    }


def _world_aggregates(**measures: str) -> dict[str, str]:
    world_filter = f"FILTER (WHERE area_code = {codes.WORLD})"
    return {
        f"world_{name}": f"max_by({measure}, year) {world_filter}"
        for name, measure in measures.items()
    }


def _min_max_aggregates(measure: str) -> dict[str, str]:
    return {
        f"lowest_{measure}": f"min({measure})",
        f"highest_{measure}": f"max({measure})",
    }


_CAPPED_IRRIGATION = "if(irrigation_share_pct > 100, 100, irrigation_share_pct)"

QUESTIONS = {
    "q01": Question(
        "How have world cereal output, area and yield moved since 1961?",
        production.world_cereals,
        findings.world_cereals,
        _latest_aggregates(
            production_mt_latest="production_mt", yield_t_ha_latest="yield_t_ha"
        ),
        featured=True,
    ),
    "q02": Question(
        "Which countries grow the most cereals?",
        production.top_cereal_producers,
        findings.top_cereal_producers,
        {"top_share_pct": "min_by(share_pct, rank)"},
        featured=True,
        subject="min_by(area, rank)",
    ),
    "q03": Question(
        "How do the continents' wheat, rice and maize yields compare?",
        production.staple_yields,
        findings.staple_yields,
        _min_max_aggregates("yield_t_ha"),
    ),
    "q04": Question(
        "Where would closing the maize yield gap add the most?",
        production.maize_yield_gap,
        findings.maize_yield_gap,
        {"p90_yield": "max(frontier_t_ha)"},
        featured=True,
    ),
    "q05": Question(
        "Did cereal growth since 2000 come from yield or from area?",
        production.growth_sources,
        findings.growth_sources,
        _min_max_aggregates("growth_pct"),
    ),
    "q06": Question(
        "How has the world's mix of meat shifted?",
        production.meat_mix,
        findings.meat_mix,
        {"meat_mt_latest": "sum(production_mt)"},
        featured=True,
        headline_rows=lambda answer, _: filter_latest_period(answer),
    ),
    "q07": Question(
        "Whose cereal harvests are the least steady?",
        production.output_volatility,
        findings.output_volatility,
        _min_max_aggregates("detrended_cv_pct"),
    ),
    "q08": Question(
        "How has undernourishment moved in each region?",
        food_security.undernourishment,
        findings.undernourishment,
        _world_aggregates(pou_latest="pou_pct", undernourished_m="undernourished_m"),
        featured=True,
    ),
    "q09": Question(
        "Where has undernourishment changed most since 2010?",
        food_security.undernourishment_change,
        findings.undernourishment_change,
        _latest_aggregates(),
        featured=True,
    ),
    "q10": Question(
        "Are women more food insecure than men?",
        food_security.gender_gap,
        findings.gender_gap,
        _world_aggregates(gap_pp="gap_pp"),
    ),
    "q11": Question(
        "How closely does hunger follow income?",
        food_security.income_and_hunger,
        findings.income_and_hunger,
        {"r_income_pou": correlation_sql("log(gdp_cap_ppp)", "log(pou_pct)")},
        featured=True,
    ),
    "q12": Question(
        "Is enough food energy enough to prevent stunting?",
        food_security.stunting_and_supply,
        findings.stunting_and_supply,
        {
            "r_adequacy_stunting": correlation_sql("des_adequacy_pct", "stunting_pct"),
            "r_sanitation_stunting": correlation_sql(
                "sanitation_basic_pct", "stunting_pct"
            ),
        },
        featured=True,
    ),
    "q13": Question(
        "How is adult obesity moving in each region?",
        food_security.obesity_trends,
        findings.obesity_trends,
        _world_aggregates(obesity_latest="obesity_pct"),
        featured=True,
    ),
    "q14": Question(
        "Which countries depend on imported cereals?",
        food_security.import_dependency,
        findings.import_dependency,
        _min_max_aggregates("cereal_import_dep_pct"),
    ),
    "q15": Question(
        "Who cannot afford a healthy diet?",
        food_security.diet_affordability,
        findings.diet_affordability,
        _world_aggregates(
            unaffordable_pct="unaffordable_pct", unaffordable_m="unaffordable_m"
        ),
        featured=True,
        headline_rows=lambda _, wh: wh.measures("any_healthy_diet", *HEALTHY_DIET),
    ),
    "q16": Question(
        "How much nitrogen does each region apply?",
        land.nitrogen_by_region,
        findings.nitrogen_by_region,
        _world_aggregates(n_kg_ha="n_kg_per_ha"),
        featured=True,
    ),
    "q17": Question(
        "Does more nitrogen go with higher cereal yields?",
        land.nitrogen_and_yield,
        findings.nitrogen_and_yield,
        {"r_n_yield": correlation_sql("log(n_kg_per_ha)", "log(cereal_yield_t_ha)")},
        featured=True,
    ),
    "q18": Question(
        "How have cropland, forest and pasture changed since 1990?",
        land.land_use_change,
        findings.land_use_change,
        _min_max_aggregates("forest_chg_pct"),
    ),
    "q19": Question(
        "Does irrigation go with higher cereal yields?",
        land.irrigation_and_yield,
        findings.irrigation_and_yield,
        {
            "r_irrigation_yield": correlation_sql(
                _CAPPED_IRRIGATION, "cereal_yield_t_ha"
            )
        },
        featured=True,
    ),
    "q20": Question(
        "How fast is organic farming spreading?",
        land.organic_farming,
        findings.organic_farming,
        _world_aggregates(organic_share_pct="organic_share_pct"),
    ),
    "q21": Question(
        "How much has each region warmed?",
        climate.regional_warming,
        findings.regional_warming,
        _world_aggregates(temp_change_5yr="recent_mean_c"),
        featured=True,
    ),
    "q22": Question(
        "What does each region's food system emit, and at which stage?",
        climate.agrifood_emissions,
        findings.agrifood_emissions,
        _world_aggregates(
            agrifood_gt="agrifood_gt", agrifood_share="agrifood_share_pct"
        ),
        featured=True,
    ),
    "q23": Question(
        "Whose food system emits the most per person?",
        climate.emissions_per_head,
        findings.emissions_per_head,
        {
            "r_income_agrifood": correlation_sql(
                "log(gdp_cap_ppp)", "log(agrifood_t_per_cap)"
            )
        },
        featured=True,
    ),
    "q24": Question(
        "Do hot years bring poor wheat harvests?",
        climate.heat_sensitivity,
        findings.heat_sensitivity,
        {"share_negative_r": "try_divide(100 * count_if(r < 0), count(*))"},
        featured=True,
    ),
    "q25": Question(
        "What makes up the emissions of farms?",
        climate.farm_gate_mix,
        findings.farm_gate_mix,
        _latest_aggregates(farm_gate_gt="farm_gate_gt"),
    ),
    "q26": Question(
        "Does cereal output keep up with population?",
        people.cereal_per_head,
        findings.cereal_per_head,
        _world_aggregates(kg_per_capita="kg_per_capita"),
        featured=True,
    ),
    "q27": Question(
        "How much farmland is left per person as towns grow?",
        people.urbanisation_and_land,
        findings.urbanisation_and_land,
        _world_aggregates(urban_share_pct="urban_share_pct"),
    ),
    "q28": Question(
        "How have the prices of staple cereals moved?",
        people.staple_price_bands,
        findings.staple_price_bands,
        _min_max_aggregates("median"),
    ),
    "q29": Question(
        "How widely do prices differ between areas?",
        people.price_dispersion,
        findings.price_dispersion,
        _min_max_aggregates("p90_p10_ratio"),
    ),
    "q30": Question(
        "Where has cereal output fallen behind population since 2010?",
        people.output_versus_population,
        findings.output_versus_population,
        {"countries_lagging": "count_if(gap_pp < 0)"},
        featured=True,
    ),
    "q31": Question(
        "How do countries score across eight indicators?",
        composite.country_scorecard,
        findings.country_scorecard,
        _min_max_aggregates("score"),
    ),
    "q32": Question(
        "How much of the data is official?",
        composite.data_provenance,
        findings.data_provenance,
        {
            "facts": "sum(n)",
            "official_pct": "100 * sum(if(flag_group = 'Official', n, 0)) / sum(n)",
        },
    ),
    "q33": Question(
        "How do the vulnerable groups of countries fare?",
        composite.country_groups,
        findings.country_groups,
        _min_max_aggregates("pou_pct"),
    ),
    "q34": Question(
        "Which large commodities grow fastest?",
        production.commodity_growth,
        findings.commodity_growth,
        _min_max_aggregates("growth_pct"),
    ),
    "q35": Question(
        "How have the world's herds changed?",
        production.livestock_herds,
        findings.livestock_herds,
        _min_max_aggregates("herd_index"),
    ),
}


def select_questions(only: Iterable[str] | None = None) -> dict[str, Question]:
    """Return the questions with the given IDs, or all questions if ``only`` is None."""
    requested_ids = set(QUESTIONS if only is None else only)
    if unknown_ids := requested_ids - QUESTIONS.keys():
        raise ValueError(f"Unknown questions: {', '.join(sorted(unknown_ids))}")
    return {
        question_id: question
        for question_id, question in QUESTIONS.items()
        if question_id in requested_ids
    }


@warehouse_query
def question_findings(wh: Warehouse, only: Iterable[str] | None = None) -> DataFrame:
    """Return the findings for all questions, or those in ``only``, as ``question, metric, subject, value`` rows.

    Each question runs as a separate job and its result is materialized once. A single plan covering all questions
    would be re-optimised after each of its hundreds of small stages.
    """

    def compute_findings(question_id: str, question: Question) -> DataFrame:
        findings_df = question.findings(materialize(question.query.on(wh)), wh)
        return materialize(findings_df.select(lit(question_id).alias("question"), "*"))

    return union_all(
        run_in_parallel(
            wh.spark,
            (
                partial(compute_findings, *entry)
                for entry in select_questions(only).items()
            ),
        )
    )
