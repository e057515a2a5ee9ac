"""Summary metrics for each query result: rankings, peaks, growth multiples, ratios, counts and medians.

Each question has one function, named after its query. It takes the query result, plus the warehouse for the few
metrics that need rows outside that result, and yields ``metric, subject, value`` DataFrames. Presentation is left to
the caller.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from granary.analysis.breakdowns import land_use_shares
from granary.analysis.relations import (
    SEGMENT_SPECS,
    fit_relations,
    build_relation_points,
    find_residual_outliers,
)
from granary.functions.aggregates import first_crossover, weighted_mean
from granary.operators.comparisons import summarise_bands
from granary.operators.latest import filter_latest_period, get_latest_rows
from granary.operators.ranking import top_and_bottom_k, top_k
from granary.questions.climate import FARM_GATE_SOURCES, FOOD_SYSTEM_STAGES
from granary.questions.composite import (
    GROUP_INDICATORS,
    SCORECARD_SIGNS,
    score_countries,
)
from granary.questions.figures import (
    CONTINENT,
    COUNTRY,
    ENDPOINT_STATS,
    OVERALL,
    ITEM,
    LATEST_STATS,
    LOW_STATS,
    PEAK_STATS,
    REGION,
    WORLD,
    Subject,
    report_continent_ranking,
    report_series_stats,
    report_extremes,
    report_values,
    report_aggregates,
    report_medians,
)
from granary.questions.food_security import regional_diet_affordability
from granary.questions.frames import select_region_rows
from granary.questions.production import (
    GROWTH_COLUMNS,
    select_major_commodities,
    summarise_maize_producers,
)
from granary.warehouse import Warehouse, codes
from granary.warehouse.areas import is_continent
from granary.warehouse.measures import HEALTHY_DIET

Findings = Iterator[DataFrame]


def _area_ratio_sql(measure: str, numerator_area: int, denominator_area: int) -> str:
    """Build a SQL aggregate for the ratio of a measure between two areas."""
    numerator, denominator = (
        f"max({measure}) FILTER (WHERE area_code = {code})"
        for code in (numerator_area, denominator_area)
    )
    return f"try_divide({numerator}, {denominator})"


def _fits(answer: DataFrame, *relations: str) -> DataFrame:
    fits_df = fit_relations(build_relation_points(answer, *relations))
    return report_values(
        fits_df, Subject("fit"), "n", "r", "slope", "doubling_effect_pct"
    )


def _report_outliers(answer: DataFrame, relation: str) -> DataFrame:
    return find_residual_outliers(
        build_relation_points(answer, relation), 3
    ).selectExpr(
        "format_string('residual_%sest_%d', side, rank) AS metric",
        f"{COUNTRY.label} AS subject",
        "residual AS value",
    )


def _report_bands(answer: DataFrame, factor: str) -> DataFrame:
    summary_df = summarise_bands(SEGMENT_SPECS[factor].membership(answer))
    return report_values(
        summary_df, Subject("band"), "n", "mean_value", "median_value", "max_value"
    )


def world_cereals(answer: DataFrame, _: Warehouse) -> Findings:
    """Report growth in world cereal production, area and yield."""
    measures = ["production_mt", "area_mha", "yield_t_ha"]
    yield report_series_stats(
        answer,
        WORLD,
        measures,
        *ENDPOINT_STATS,
        "multiple",
        "growth_pct",
        "annual_growth_pct",
    )


def top_cereal_producers(answer: DataFrame, _: Warehouse) -> Findings:
    """Report production concentration and the continent with the most top producers."""
    yield report_extremes(answer, COUNTRY, "share_pct", highest=3)
    yield report_aggregates(
        answer,
        OVERALL,
        top3_production_mt="sum(production_mt) FILTER (WHERE rank <= 3)",
        top3_share_pct="sum(share_pct) FILTER (WHERE rank <= 3)",
        listed_production_mt="sum(production_mt)",
        listed_share_pct="sum(share_pct)",
    )
    producer_counts_df = answer.groupBy("region").agg(count("*").alias("producers"))
    yield report_extremes(
        producer_counts_df, Subject("region", "region"), "producers", highest=1
    )


def staple_yields(answer: DataFrame, _: Warehouse) -> Findings:
    """Report the top and bottom continents by yield for each crop, and by maize yield growth."""
    latest_df = filter_latest_period(answer)
    yield top_and_bottom_k(
        latest_df, ["item_code"], "yield_t_ha", "area_code", 1, ("leader", "trailer")
    ).selectExpr(
        "'yield_t_ha_' || side AS metric",
        "concat_ws(': ', item, region) AS subject",
        "yield_t_ha AS value",
    )
    yield report_aggregates(
        latest_df,
        ITEM,
        leader_to_trailer="try_divide(max(yield_t_ha), min(yield_t_ha))",
        latest_year="max(year)",
    )
    yield report_extremes(
        latest_df.filter(col("item_code") == codes.MAIZE),
        REGION,
        "multiple_since_1961",
        highest=1,
        lowest=1,
    )


def maize_yield_gap(answer: DataFrame, wh: Warehouse) -> Findings:
    """Report potential production gains from closing yield gaps, and median yields across all major producers."""
    yield report_aggregates(
        top_k(answer, "potential_extra_mt", "area_code", 20),
        OVERALL,
        frontier_t_ha="max(frontier_t_ha)",
        top3_potential_mt="sum(potential_extra_mt) FILTER (WHERE rank <= 3)",
        top20_potential_mt="sum(potential_extra_mt)",
    )
    yield report_extremes(answer, COUNTRY, "potential_extra_mt", highest=3)
    yield report_medians(
        summarise_maize_producers(wh), "yield_t_ha", OVERALL, CONTINENT
    )


def growth_sources(answer: DataFrame, _: Warehouse) -> Findings:
    """Report each region's production growth and its decomposition."""
    yield report_values(answer, REGION, *GROWTH_COLUMNS)


def meat_mix(answer: DataFrame, _: Warehouse) -> Findings:
    """Report first and latest meat production totals and shares, and the year poultry overtook pig meat."""
    yield report_series_stats(answer, ITEM, ["share_pct"], *ENDPOINT_STATS)
    yearly_df = answer.groupBy("year").agg(
        F.sum("production_mt").alias("meat_mt"),
        expr(
            f"max(production_mt) FILTER (WHERE item_code = '{codes.POULTRY_MEAT}') AS poultry"
        ),
        expr(
            f"max(production_mt) FILTER (WHERE item_code = '{codes.PIG_MEAT}') AS pig"
        ),
    )
    yield report_series_stats(yearly_df, WORLD, ["meat_mt"], *ENDPOINT_STATS)
    yield report_aggregates(
        yearly_df, WORLD, poultry_overtakes_pig_year=first_crossover("poultry", "pig")
    )


def output_volatility(answer: DataFrame, _: Warehouse) -> Findings:
    """Report the most volatile producers, their counts by continent and the median volatility."""
    yield report_extremes(answer, COUNTRY, "detrended_cv_pct", highest=3)
    yield report_aggregates(
        top_k(answer, "detrended_cv_pct", "area_code", 20),
        CONTINENT,
        among_20_most_volatile="count(*)",
    )
    yield report_medians(answer, "detrended_cv_pct", OVERALL)


def undernourishment(answer: DataFrame, _: Warehouse) -> Findings:
    """Report first, lowest and latest undernourishment by region, and the latest continent ranking."""
    yield report_series_stats(
        answer, REGION, ["pou_pct", "undernourished_m"], *ENDPOINT_STATS, *LOW_STATS
    )
    yield report_continent_ranking(answer, "pou_pct")


def undernourishment_change(answer: DataFrame, _: Warehouse) -> Findings:
    """Report the worst affected countries, the largest changes, and how many improved or worsened by over 5 points."""
    yield report_extremes(answer, COUNTRY, "pou_pct", highest=15)
    yield report_extremes(answer, COUNTRY, "change_pp", highest=8, lowest=8)
    yield report_aggregates(
        answer,
        OVERALL,
        countries="count(*)",
        improved="count_if(change_pp < 0)",
        worse_by_over_5pp="count_if(change_pp > 5)",
    )


def gender_gap(answer: DataFrame, _: Warehouse) -> Findings:
    """Report each region's latest and peak food insecurity gender gap, and the latest continent ranking."""
    yield report_series_stats(
        answer,
        REGION,
        ["fies_mod_sev_f_pct", "fies_mod_sev_m_pct", "gap_pp"],
        *LATEST_STATS,
        *PEAK_STATS,
    )
    yield report_continent_ranking(answer, "gap_pp")


def income_and_hunger(answer: DataFrame, _: Warehouse) -> Findings:
    """Report the regression of undernourishment on income, its outliers and statistics by income band."""
    yield _fits(answer, "income_hunger")
    yield _report_outliers(answer, "income_hunger")
    yield _report_bands(answer, "income")


def stunting_and_supply(answer: DataFrame, _: Warehouse) -> Findings:
    """Report how stunting correlates with dietary energy supply and sanitation, and the worst affected countries."""
    yield _fits(answer, "supply_stunting", "sanitation_stunting")
    yield report_aggregates(
        answer,
        OVERALL,
        stunted_despite_supply="count_if(des_adequacy_pct >= 120 AND stunting_pct > 20)",
    )
    yield report_extremes(answer, COUNTRY, "stunting_pct", highest=3)


def obesity_trends(answer: DataFrame, _: Warehouse) -> Findings:
    """Report obesity change by region, the latest continent ranking and the continent with the largest increase."""
    yield report_series_stats(
        answer, REGION, ["obesity_pct"], *ENDPOINT_STATS, "change"
    )
    yield report_continent_ranking(answer, "obesity_pct")
    latest_df = get_latest_rows(answer.filter(is_continent()), ["area_code"])
    yield report_extremes(latest_df, REGION, "rise_pp", highest=1)


def import_dependency(answer: DataFrame, _: Warehouse) -> Findings:
    """Report the most import-dependent countries (population 1M or more), counts by threshold and continent medians."""
    yield report_extremes(
        answer.filter("population_m >= 1"), COUNTRY, "cereal_import_dep_pct", highest=25
    )
    yield report_aggregates(
        answer,
        OVERALL,
        importing_nearly_all="count_if(cereal_import_dep_pct >= 99)",
        importing_half_or_more="count_if(cereal_import_dep_pct >= 50)",
        net_exporters="count_if(cereal_import_dep_pct < 0)",
    )
    yield report_aggregates(
        answer, CONTINENT, cereal_import_dep_pct_median="max(region_median_pct)"
    )


def diet_affordability(answer: DataFrame, wh: Warehouse) -> Findings:
    """Report first and latest diet cost and affordability by region, and the worst affected countries."""
    yield report_series_stats(
        regional_diet_affordability.on(wh), REGION, list(HEALTHY_DIET), *ENDPOINT_STATS
    )
    yield report_extremes(answer, COUNTRY, "unaffordable_pct", highest=15)


def nitrogen_by_region(answer: DataFrame, _: Warehouse) -> Findings:
    """Report nitrogen use growth by region, the latest continent ranking and the Asia-to-Africa ratio."""
    yield report_series_stats(
        answer, REGION, ["n_kg_per_ha", "n_use_mt"], *ENDPOINT_STATS, "multiple"
    )
    yield report_continent_ranking(answer, "n_kg_per_ha")
    yield report_aggregates(
        filter_latest_period(answer),
        OVERALL,
        asia_to_africa=_area_ratio_sql("n_kg_per_ha", codes.ASIA, codes.AFRICA),
    )


def nitrogen_and_yield(answer: DataFrame, _: Warehouse) -> Findings:
    """Report the regression of yield on nitrogen, its outliers, and band statistics to assess diminishing returns."""
    yield _fits(answer, "nitrogen_yield")
    yield _report_outliers(answer, "nitrogen_yield")
    yield _report_bands(answer, "nitrogen")


def land_use_change(answer: DataFrame, wh: Warehouse) -> Findings:
    """Report cropland and forest change by region, and land use shares in the final year."""
    yield report_values(
        answer, REGION, "cropland_chg_pct", "forest_chg_pct", "forest_chg_mha"
    )
    shares_df = select_region_rows(wh, land_use_shares.on(wh))
    latest_df = filter_latest_period(shares_df, answer.selectExpr("to_year AS year"))
    yield latest_df.selectExpr(
        "land_use || '_share_pct' AS metric", "region AS subject", "share_pct AS value"
    )


def irrigation_and_yield(answer: DataFrame, _: Warehouse) -> Findings:
    """Report the regression of yield on irrigation share, band statistics and high-yield rain-fed countries."""
    fit_df = fit_relations(
        build_relation_points(answer, "irrigation_yield")
    ).withColumn("t_ha_per_10pp", col("slope") * 10)
    yield report_values(fit_df, Subject("fit"), "n", "r", "t_ha_per_10pp")
    yield _report_bands(answer, "irrigation")
    rain_fed_df = answer.filter("irrigation_share_pct < 10 AND cereal_yield_t_ha > 6")
    yield report_values(
        rain_fed_df.withColumnRenamed("cereal_yield_t_ha", "rain_fed_yield_t_ha"),
        COUNTRY,
        "rain_fed_yield_t_ha",
    )


def organic_farming(answer: DataFrame, _: Warehouse) -> Findings:
    """Report organic farmland growth by region and the latest continent ranking."""
    yield report_series_stats(
        answer,
        REGION,
        ["organic_agri_kha", "organic_share_pct"],
        *ENDPOINT_STATS,
        "multiple",
    )
    yield report_continent_ranking(answer, "organic_share_pct")


def regional_warming(answer: DataFrame, _: Warehouse) -> Findings:
    """Report each region's latest and peak temperature change, recent mean and pre-1970 baseline."""
    yield report_series_stats(
        answer, REGION, ["temp_change_c", "rolling5"], *LATEST_STATS, *PEAK_STATS
    )
    baseline_sql = "avg(temp_change_c) FILTER (WHERE year < 1970)"
    yield report_aggregates(
        answer,
        REGION,
        recent_mean_c="max(recent_mean_c)",
        mean_before_1970_c=baseline_sql,
    )


def agrifood_emissions(answer: DataFrame, _: Warehouse) -> Findings:
    """Report emissions growth by region and stage, and the latest continent ranking."""
    yield report_series_stats(
        answer,
        REGION,
        [*FOOD_SYSTEM_STAGES, "agrifood_share_pct"],
        *ENDPOINT_STATS,
        "growth_pct",
    )
    yield report_continent_ranking(answer, "agrifood_gt")


def emissions_per_head(answer: DataFrame, _: Warehouse) -> Findings:
    """Report the top per-capita emitters, the population-weighted mean, the median and the regression on income."""
    yield report_extremes(answer, COUNTRY, "agrifood_t_per_cap", highest=20)
    yield report_aggregates(
        answer,
        OVERALL,
        weighted_t_per_cap=weighted_mean("agrifood_t_per_cap", "population_m"),
    )
    yield report_medians(answer, "agrifood_t_per_cap", OVERALL)
    yield _fits(answer, "income_emissions")


def heat_sensitivity(answer: DataFrame, _: Warehouse) -> Findings:
    """Report the share of producers with a negative temperature-yield correlation, and the median and extreme ``r``."""
    yield report_aggregates(
        answer,
        OVERALL,
        growers="count(*)",
        hurt_by_heat_pct="100 * count_if(r < 0) / count(*)",
    )
    yield report_medians(answer, "r", OVERALL)
    yield report_extremes(answer, COUNTRY, "r", highest=3, lowest=3)


def farm_gate_mix(answer: DataFrame, _: Warehouse) -> Findings:
    """Report the growth multiple and latest share of each farm-gate emissions source."""
    yield report_series_stats(
        answer, WORLD, ["farm_gate_gt", *FARM_GATE_SOURCES], *ENDPOINT_STATS, "multiple"
    )
    share_exprs = {
        source.replace(
            "_gt", "_share_pct"
        ): f"max_by(try_divide(100 * {source}, farm_gate_gt), year)"
        for source in (*FARM_GATE_SOURCES, "other_gt")
    }
    yield report_aggregates(answer, WORLD, **share_exprs)


def cereal_per_head(answer: DataFrame, _: Warehouse) -> Findings:
    """Report first and latest per-capita output by region, the continent ranking and the Americas-to-Africa ratio."""
    yield report_series_stats(
        answer, REGION, ["kg_per_capita", "population_m"], *ENDPOINT_STATS
    )
    yield report_continent_ranking(answer, "kg_per_capita")
    ratio_sql = _area_ratio_sql("kg_per_capita", codes.AMERICAS, codes.AFRICA)
    yield report_aggregates(
        filter_latest_period(answer), OVERALL, americas_to_africa=ratio_sql
    )


def urbanisation_and_land(answer: DataFrame, _: Warehouse) -> Findings:
    """Report the change in urban share and farmland per capita by region, over the years with land data."""
    land_df = answer.dropna(subset=["agri_ha_per_capita"])
    yield report_series_stats(
        land_df,
        REGION,
        ["urban_share_pct", "agri_ha_per_capita"],
        *ENDPOINT_STATS,
        "growth_pct",
    )


def staple_price_bands(answer: DataFrame, _: Warehouse) -> Findings:
    """Report each staple's latest and peak median price, and its growth since 2019."""
    yield report_series_stats(answer, ITEM, ["median"], *LATEST_STATS, *PEAK_STATS)
    growth_sql = (
        "100 * (max_by(median, year) / max(median) FILTER (WHERE year = 2019) - 1)"
    )
    yield report_aggregates(answer, ITEM, growth_since_2019_pct=growth_sql)


def price_dispersion(answer: DataFrame, _: Warehouse) -> Findings:
    """Report each staple's median price and P90/P10 ratio, and the staples with the highest and lowest ratio."""
    staples_df = answer.select(
        "item_code", "item", "item_median", "p90_p10_ratio"
    ).distinct()
    yield report_values(staples_df, ITEM, "item_median", "p90_p10_ratio")
    yield report_extremes(staples_df, ITEM, "p90_p10_ratio", highest=1, lowest=1)


def output_versus_population(answer: DataFrame, _: Warehouse) -> Findings:
    """Count countries whose output lagged population growth, overall and by continent, and report the largest gaps."""
    for subject in (OVERALL, CONTINENT):
        yield report_aggregates(
            answer, subject, countries="count(*)", lagging="count_if(gap_pp < 0)"
        )
    yield report_extremes(answer, COUNTRY, "gap_pp", lowest=5)


def country_scorecard(answer: DataFrame, wh: Warehouse) -> Findings:
    """Report the top and bottom 12 countries with z-scores, and median scores by continent and development status."""
    yield report_extremes(answer, COUNTRY, "score", highest=12, lowest=12)
    scored_df = score_countries(wh)
    development_status = Subject(
        "if(is_ldc = 1, 'Least developed', 'Not least developed')"
    )
    yield report_medians(scored_df, "score", CONTINENT, development_status)
    extremes_df = top_and_bottom_k(
        scored_df, [], "score", "area_code", 12
    ).dropDuplicates(["area_code"])
    yield report_values(
        extremes_df, COUNTRY, *(f"{indicator}_z" for indicator in SCORECARD_SIGNS)
    )


def data_provenance(answer: DataFrame, _: Warehouse) -> Findings:
    """Report overall fact counts and shares by provenance, and each domain's share of official data."""
    yield report_aggregates(answer, OVERALL, facts="sum(n)")
    with_total_df = answer.withColumn("all_facts", answer.agg(F.sum("n")).scalar())
    yield report_aggregates(
        with_total_df,
        Subject("flag_group"),
        facts="sum(n)",
        share_pct="100 * sum(n) / max(all_facts)",
    )
    yield report_aggregates(
        answer,
        Subject("domain"),
        official_share_pct="sum(if(flag_group = 'Official', share, 0))",
    )


def country_groups(answer: DataFrame, _: Warehouse) -> Findings:
    """Report each group's country count and indicator medians."""
    yield report_values(answer, Subject("grp"), "n", *GROUP_INDICATORS)


def commodity_growth(answer: DataFrame, wh: Warehouse) -> Findings:
    """Report the fastest-growing commodities and the largest tonnage increases across all major commodities."""
    yield report_extremes(answer, ITEM, "growth_pct", highest=3)
    yield report_extremes(select_major_commodities(wh), ITEM, "added_mt", highest=5)


def livestock_herds(answer: DataFrame, _: Warehouse) -> Findings:
    """Report the first and latest head count and the growth multiple for each livestock type."""
    yield report_series_stats(answer, ITEM, ["head_m"], *ENDPOINT_STATS, "multiple")
