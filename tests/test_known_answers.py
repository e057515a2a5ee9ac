"""Test each question on synthetic facts against hand-computed rows covering thresholds, ties, gaps and year ranges."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from math import log, sqrt

import pytest

from granary.questions.catalogue import QUESTIONS
from tests.comparison import assert_same_rows
from tests.inputs import area, make_fact, make_item, write_tables

WORLD = 5000
AFRICA = 5100
ASIA = 5300
EUROPE = 5400
FORMER_STATE = 90
UNKNOWN = 99
AREAS = [
    *(area(code, "Aland", "Asia" if code < 30 else "Africa") for code in range(1, 40)),
    area(40, "Poor island", "Africa", is_ldc=1, is_sids=1),
    area(41, "Inland island", "Africa", is_sids=1, is_lldc=1),
    area(FORMER_STATE, "Old Aland"),
    *(
        area(code, f"Region {code}", is_aggregate=1)
        for code in (WORLD, AFRICA, ASIA, EUROPE)
    ),
]
TONNES = "QCL/1717/5510"
HECTARES = "QCL/1717/5312"
YIELD = "QCL/1717/5412"
HUNGER = "FS/210041/6121"
PEOPLE = "OA/3010/511"
NITROGEN = "RFN/3102/5159"
WARMING = "ET/7020/7271"
# Orthogonal to linear and quadratic trends, so detrending leaves these four values unchanged.
RESIDUAL_PATTERN = (-1, 3, -3, 1)


def index_by_year(first, values):
    return dict(enumerate(values, start=first))


def make_wheat_series(area_code, hectares, yields, temperatures, first=1990):
    series = {"QCL/15/5312": hectares, "QCL/15/5412": yields, WARMING: temperatures}
    return [
        (name, area_code, index_by_year(first, values))
        for name, values in series.items()
    ]


NOISY_YIELDS = [3000 + 30 * residual for residual in RESIDUAL_PATTERN * 5]
SCORED_SERIES = (
    HUNGER,
    "FS/21025/6121",
    "FS/21035/6121",
    "FS/21042/6121",
    "CAHD/7005/6121",
    "FS/21010/6121",
)

# Question key -> (input facts as (series, area, values by year), columns to compare, expected rows).
CASES = {
    "q01": (
        [
            (TONNES, WORLD, {1961: 2e6, 1962: 3e6}),
            (YIELD, WORLD, {1963: 1500}),
            (TONNES, 1, {1964: 1}),
        ],
        "year production_mt production_index yield_t_ha yield_index",
        [
            (1961, 2.0, 100.0, None, None),
            (1962, 3.0, 150.0, None, None),
            (1963, None, None, 1.5, None),
        ],
    ),
    "q02": (
        [
            (TONNES, WORLD, {2019: 1, 2020: 200}),
            (TONNES, 1, {2021: 900}),
            (HECTARES, 2, {2020: 5}),
            *((TONNES, code, {2020: 10}) for code in range(3, 19)),
            *((TONNES, code, {2020: 50}) for code in (20, FORMER_STATE, ASIA, UNKNOWN)),
        ],
        "rank area_code year share_pct",
        [(1, 20, 2020, 25.0), *((code - 1, code, 2020, 5.0) for code in range(3, 17))],
    ),
    "q03": (
        [
            ("QCL/15/5412", AFRICA, {1961: 1000, 2000: 3000}),
            ("QCL/15/5412", ASIA, {2000: 3000}),
            ("QCL/15/5412", EUROPE, {1961: 0, 2000: 2000}),
            ("QCL/15/5510", ASIA, {1961: 7}),
            ("QCL/15/5412", WORLD, {2000: 9000}),
        ],
        "area_code year multiple_since_1961 rank",
        [
            *(
                (AFRICA, 1961, 1.0, 1),
                (ASIA, 1961, None, None),
                (EUROPE, 1961, None, 2),
            ),
            *((AFRICA, 2000, 3.0, 1), (ASIA, 2000, None, 1), (EUROPE, 2000, None, 3)),
        ],
    ),
    "q04": (
        [
            ("QCL/56/5312", 1, index_by_year(2022, [9e4, 1e5, 1.1e5])),
            ("QCL/56/5412", 1, {2021: 9000, 2022: 1000, 2024: 3000}),
            *(
                ("QCL/56/5312", code, index_by_year(2022, [hectares] * 3))
                for code, hectares in ((2, 1e6), (3, 99_999), (4, 1e6))
            ),
            ("QCL/56/5312", 5, {2022: 1e6, 2024: 1e6}),
            *(("QCL/56/5412", code, {2024: 12_000}) for code in (2, 3, 5)),
        ],
        "area_code yield_t_ha frontier_t_ha gap_t_ha potential_extra_mt",
        [
            (1, 2.0, 11.0, 9.0, 0.9),
            (2, 12.0, 11.0, -1.0, 0.0),
            (4, None, 11.0, None, None),
        ],
    ),
    "q05": (
        [
            *(
                (name, WORLD, {2000: 1, 2020: end})
                for name, end in ((TONNES, 8), (HECTARES, 2), (YIELD, 4))
            ),
            (TONNES, ASIA, {2000: 5, 2020: 5}),
            (TONNES, AFRICA, {2000: 5, 2021: 9}),
        ],
        "area_code to_year growth_pct area_share yield_share area_contrib_pct",
        [
            (WORLD, 2020, 700.0, 100 / 3, 200 / 3, 100 * log(2)),
            (ASIA, 2020, 0.0, 0.0, 0.0, None),
        ],
    ),
    "q06": (
        [
            ("QCL/1806/5510", WORLD, {2000: 1e6, 2001: 0}),
            ("QCL/1035/5510", WORLD, {2000: 3e6}),
            ("QCL/1765/5510", WORLD, {2000: 9e6}),
        ],
        "item_code year share_pct",
        [("1806", 2000, 25.0), ("1035", 2000, 75.0), ("1806", 2001, None)],
    ),
    "q07": (
        [
            (
                TONNES,
                1,
                index_by_year(
                    2010, [1e6 + 1e4 * residual for residual in RESIDUAL_PATTERN * 3]
                ),
            ),
            (TONNES, 2, index_by_year(2009, [2e6 + 1e5 * step for step in range(17)])),
            (TONNES, 3, index_by_year(2014, [5e6] * 12)),
            (TONNES, 4, index_by_year(2010, [999_999] * 15)),
        ],
        "area_code n mean_mt detrended_cv_pct",
        [(1, 12, 1.0, sqrt(60 / 11)), (2, 15, 2.8, 0.0)],
    ),
    "q08": (
        [
            (HUNGER, ASIA, index_by_year(2001, [9, 4, 4])),
            ("FS/210011/6132", ASIA, {2003: 70, 2004: 60}),
            (HUNGER, 1, {2001: 1}),
        ],
        "year undernourished_m low_year",
        [(2001, None, 2002), (2002, None, 2002), (2003, 70.0, 2002)],
    ),
    "q09": (
        [
            (HUNGER, 1, {2010: 20, 2022: 12}),
            ("FS/210041/6126", 1, {2022: 15}),
            (HUNGER, 2, {2010: 20, 2021: 1}),
            (HUNGER, 3, {2011: 20, 2022: 1}),
            (HUNGER, WORLD, {2010: 20, 2023: 1}),
        ],
        "area_code year pou_pct change_pp undernourished_m",
        [(1, 2022, 15.0, -5.0, None)],
    ),
    "q10": (
        [
            ("FS/210091F/6121", ASIA, {2020: 10, 2021: 10}),
            ("FS/210091M/6121", ASIA, {2020: 12}),
            ("FS/210091m/6121", ASIA, {2021: 5}),
        ],
        "year gap_pp",
        [(2020, -2.0)],
    ),
    "q11": (
        [
            (HUNGER, 1, {1999: 7, 2000: 0, 2020: 5}),
            ("FS/22013/6126", 1, {1999: 1, 2000: -3, 2021: 9}),
            (PEOPLE, 1, {2000: 2500, 2020: 1}),
            (HUNGER, 2, {2020: 5}),
        ],
        "area_code year gdp_cap_ppp pou_pct population_m",
        [(1, 2000, -3.0, 0.0, 2.5)],
    ),
    "q12": (
        [
            ("FS/21025/6121", 1, {2010: 30, 2020: 20}),
            ("FS/21010/6121", 1, {2010: 99, 2019: 120}),
            ("FS/21048/6121", 1, {2009: 40, 2020: 60}),
            ("FS/21047/6121", 1, {2010: 70}),
        ],
        "year stunting_pct des_adequacy_pct sanitation_basic_pct water_basic_pct",
        [(2010, 30.0, 99.0, None, 70.0)],
    ),
    "q13": (
        [
            ("FS/21042/6121", ASIA, {2000: 5, 2010: 8}),
            ("FS/21042/6121", AFRICA, {2010: 6}),
            (HUNGER, ASIA, {1999: 1}),
        ],
        "area_code year rise_pp",
        [(ASIA, 2000, 0.0), (ASIA, 2010, 3.0), (AFRICA, 2010, 0.0)],
    ),
    "q14": (
        [
            ("FS/21035/6121", 1, {2010: 90, 2015: -40}),
            *(("FS/21035/6121", code, {2020: 60}) for code in (2, 30, FORMER_STATE)),
            (PEOPLE, 1, {2020: 1000}),
        ],
        "area_code year cereal_import_dep_pct population_m region_median_pct",
        [
            (1, 2015, -40.0, None, 10.0),
            (2, 2020, 60.0, None, 10.0),
            (30, 2020, 60.0, None, 60.0),
        ],
    ),
    "q15": (
        [
            *(
                ("CAHD/7005/6121", code, {year: 30})
                for code, year in ((1, 2022), (2, 2021), (WORLD, 2023))
            ),
            *(("CAHD/70040/6226", code, {2022: 3}) for code in (1, 2)),
            ("CAHD/70043/6226", 1, {2022: 4}),
            ("CAHD/7006/6132", 1, {2021: 8}),
        ],
        "area_code year cohd_ppp_per_day unaffordable_m",
        [(1, 2022, 4.0, None)],
    ),
    "q16": (
        [
            (NITROGEN, ASIA, {1970: 10, 2000: 35}),
            ("RFN/3102/5157", ASIA, {1961: 1, 2000: 2e6}),
            (NITROGEN, AFRICA, {1970: 0}),
        ],
        "area_code year n_use_mt n_multiple",
        [(ASIA, 1970, None, 1.0), (ASIA, 2000, 2.0, 3.5), (AFRICA, 1970, None, None)],
    ),
    "q17": (
        [
            *(
                (NITROGEN, code, {2021: 5, 2022: rate})
                for code, rate in ((1, 80), (2, 0), (3, 80))
            ),
            (NITROGEN, 4, {2021: 80}),
            *(
                (HECTARES, code, {2021: 1e6, 2022: 49_999 if code == 3 else 50_000})
                for code in (1, 2, 3, 4)
            ),
        ],
        "area_code year n_kg_per_ha cereal_yield_t_ha",
        [(1, 2022, 80.0, None)],
    ),
    "q18": (
        [
            ("RL/6620/5110", WORLD, {1990: 100, 2020: 110, 2021: 500, 2024: 900}),
            ("RL/6646/5110", WORLD, {1990: 4000, 2020: 3000}),
            ("RL/6620/5110", ASIA, {1990: 50, 2010: 70}),
            ("RL/6620/5110", AFRICA, {2000: 50}),
            ("RL/6620/5110", 1, {2023: 50}),
            ("RL/6620/7208", WORLD, {2023: 50}),
        ],
        "area_code to_year crop1 cropland_chg_pct forest_chg_pct forest_chg_mha",
        [(WORLD, 2020, 110.0, 10.0, -25.0, -1.0), (ASIA, 2020, 50.0, 0.0, None, None)],
    ),
    "q19": (
        [
            *(
                ("RL/6690/5110", code, {2019: 1, 2020: 30, 2021: 1})
                for code in (1, 2, 3, 4)
            ),
            *(
                ("RL/6621/5110", code, {2019: 9, 2020: 0 if code == 3 else 20})
                for code in (1, 2, 3, 4)
            ),
            ("RL/6650/5110", 2, {2020: 40}),
            *(
                (HECTARES, code, {2019: 1e6, 2020: 49_999 if code == 4 else 50_000})
                for code in (1, 2, 3, 4)
            ),
        ],
        "area_code year irrigation_share_pct",
        [(1, 2020, 150.0), (2, 2020, 50.0)],
    ),
    "q20": (
        [
            ("RL/6671/5110", ASIA, {2005: 2, 2020: 10}),
            ("RL/6610/5110", ASIA, {2000: 1, 2020: 500}),
        ],
        "year organic_share_pct organic_multiple",
        [(2005, None, 1.0), (2020, 2.0, 5.0)],
    ),
    "q21": (
        [
            (WARMING, ASIA, {1970: 6, 1980: 0, 1990: 3, 2015: 3, 2016: 3, 2019: 1}),
            (WARMING, AFRICA, {2020: 4}),
        ],
        "year rolling5 recent_mean_c",
        [
            *((1970, None, 2.0), (1980, None, 2.0), (1990, 3.0, 2.0), (2015, 3.0, 2.0)),
            *((2016, 3.0, 2.0), (2019, 2.0, 2.0), (2020, None, 4.0)),
        ],
    ),
    "q22": (
        [
            ("GT/6518/723113", ASIA, {2019: 1e6, 2020: 3e6}),
            ("GT/6825/723113", ASIA, {2019: 0, 2020: 1e7, 2021: 1}),
            ("GT/6996/7225", ASIA, {2020: 1}),
        ],
        "year agrifood_gt farm_gate_gt agrifood_share_pct",
        [(2019, 1.0, None, None), (2020, 3.0, None, 30.0)],
    ),
    "q23": (
        [
            *(("GT/6518/723113", code, {2020: 6000}) for code in (1, 2)),
            ("GT/6996/723113", 3, {2020: 1000, 2021: 1}),
            *(
                (PEOPLE, code, {2020: 1000 if code == 2 else 2000})
                for code in (1, 2, 3, 4)
            ),
        ],
        "area_code year agrifood_t_per_cap farm_gate_t_per_cap",
        [(1, 2020, 3.0, None), (3, 2020, None, 0.5)],
    ),
    "q24": (
        [
            *make_wheat_series(
                1,
                [2e5] * 20,
                NOISY_YIELDS,
                [-residual for residual in RESIDUAL_PATTERN * 5],
            ),
            *make_wheat_series(2, [2e5] * 20, NOISY_YIELDS, [1] * 20),
            *make_wheat_series(
                3,
                [2e5] * 20,
                [3000 + step * step for step in range(20)],
                RESIDUAL_PATTERN * 5,
            ),
            *make_wheat_series(
                4, [2e5] * 19 + [199_999], NOISY_YIELDS, RESIDUAL_PATTERN * 5
            ),
            *make_wheat_series(
                5, [2e5] * 20, NOISY_YIELDS, RESIDUAL_PATTERN * 5, first=1989
            ),
        ],
        "area_code n r",
        [(1, 20, -1.0), (2, 20, None), (3, 20, None)],
    ),
    "q25": (
        [
            ("GT/6996/723113", WORLD, {2019: 3e6, 2020: 3e6}),
            *(
                (f"GT/{source}/723113", WORLD, {2020: 1e6, 2021: 1e6})
                for source in (5058, 5059, 5060, 5061)
            ),
            ("GT/5058/723113", WORLD, {2019: 1e6}),
        ],
        "year enteric_gt other_gt",
        [(2019, 1.0, None), (2020, 1.0, -1.0)],
    ),
    "q26": (
        [
            (TONNES, ASIA, index_by_year(2018, [6e5] * 3)),
            (PEOPLE, ASIA, {2020: 2000, 2021: 1}),
            ("OA/3010/561", ASIA, {2019: 1}),
        ],
        "year kg_per_capita population_m",
        [(2019, None, None), (2020, 300.0, 2.0)],
    ),
    "q27": (
        [
            ("OA/3010/561", ASIA, {2019: 5, 2020: 60}),
            (PEOPLE, ASIA, {2020: 200, 2021: 1}),
            ("RL/6610/5110", ASIA, {2020: 50}),
        ],
        "year urban_share_pct agri_ha_per_capita",
        [(2019, None, None), (2020, 30.0, 0.25)],
    ),
    "q28": (
        [
            ("PP/15/5532", 4990 + price, {2020: price, 2021: price - 1})
            for price in range(1, 16)
        ],
        "year n q1 median q3",
        [(2020, 15, 4.5, 8.0, 11.5)],
    ),
    "q29": (
        [
            *(
                ("PP/15/5532", code, {2020: price})
                for code, price in ((1, 100), (2, 200), (3, 0), (FORMER_STATE, 900))
            ),
            ("PP/15/5532", 4, {2019: 700}),
            ("PP/56/5532", 1, {2010: 50}),
            ("PP/27/5532", 1, {2020: 50}),
            ("PP/27/5532", UNKNOWN, {2021: 0}),
        ],
        "item_code area_code year item_median p90_p10_ratio",
        [
            ("15", 1, 2020, 150.0, 190 / 110),
            ("15", 2, 2020, 150.0, 190 / 110),
            ("56", 1, 2010, 50.0, 1.0),
        ],
    ),
    "q30": (
        [
            *(
                (TONNES, code, {2010: 99_999 if code == 2 else 1e5, 2024: 1.1e5})
                for code in (1, 2, 3, 4)
            ),
            *(
                (PEOPLE, code, {2010: 800, 2024: 999 if code == 3 else 1000})
                for code in (1, 2, 3)
            ),
            (PEOPLE, 4, {2010: 0, 2024: 1000}),
        ],
        "area_code prod_growth_pct pop_growth_pct gap_pp",
        [(1, 10.0, 25.0, -15.0), (4, 10.0, None, None)],
    ),
    # Values 1, 2 and 3 have z-scores -1, 0 and 1. On the indicator country 2 lacks, 1 and 3 score -0.71 and 0.71.
    "q31": (
        [
            *(
                (name, code, {2000: 50, 2010 + code: code})
                for name in SCORED_SERIES
                for code in (1, 3)
            ),
            *((name, 2, {2020: 2}) for name in SCORED_SERIES[:5]),
            *((YIELD, code, {2020: 4000}) for code in (1, 2, 3)),
            *((name, 4, {2020: 99}) for name in SCORED_SERIES[1:]),
        ],
        "area_code n_indicators score",
        [(1, 6, (5 - sqrt(0.5)) / 6), (3, 6, (sqrt(0.5) - 5) / 6)],
    ),
    "q32": (
        [
            (TONNES, code, {2020: 1}, flag)
            for code, flag in enumerate(["A", "X", "a", "A ", None])
        ],
        "flag_group n share",
        [
            ("Official", 1, 20.0),
            ("External source", 1, 20.0),
            ("Other / unspecified", 3, 60.0),
        ],
    ),
    "q33": (
        [
            *((HUNGER, code, {2000: 99, 2020: code}) for code in (1, 2, 40, 41)),
            *(("FS/21025/6121", code, {2005: 10 * code}) for code in (1, 3)),
        ],
        "grp n pou_pct stunting_pct",
        [
            ("Least developed", 1, 40.0, None),
            ("Small island", 1, 41.0, None),
            ("Land-locked developing", 0, None, None),
            ("Other", 2, 1.5, 10.0),
        ],
    ),
    "q34": (
        [
            *(
                (f"QCL/{code}/5510", WORLD, {2000: 1e7, 2024: 2e7})
                for code in (*range(9, 30), 1700, "402b")
            ),
            ("QCL/1699/5510", WORLD, {2000: 1e7, 2024: 4e7}),
            ("QCL/2/5510", WORLD, {2000: 1, 2024: 19_999_999}),
            ("QCL/1/5510", WORLD, {2000: 0, 2024: 9e7}),
        ],
        "item_code growth_pct",
        [("1699", 300.0), *((str(code), 100.0) for code in range(10, 29))],
    ),
    "q35": (
        [
            ("QCL/866/5111", WORLD, {1970: 2e6, 2020: 3e6}),
            ("QCL/1057/5112", WORLD, {2020: 4000}),
            ("QCL/866/5111", 1, {1961: 1}),
        ],
        "item_code year head_m herd_index",
        [
            ("866", 1970, 2.0, 100.0),
            ("866", 2020, 3.0, 150.0),
            ("1057", 2020, 4.0, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Submit every case to a thread pool and yield the futures by question key."""

    def run_case(key, case_dir):
        input_series, columns, _ = CASES[key]
        facts = [
            make_fact(name, code, *point, *flag)
            for name, code, values, *flag in input_series
            for point in values.items()
        ]
        items = [
            make_item(*item_key)
            for item_key in {(row["domain"], row["item_code"]) for row in facts}
        ]
        data_dir = write_tables(
            case_dir, observation=facts, dim_area=AREAS, dim_item=items
        )
        return QUESTIONS[key].query(spark, data_dir).select(*columns.split()).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            key: pool.submit(run_case, key, tmp_path_factory.mktemp(key))
            for key in CASES
        }


@pytest.mark.parametrize("key", QUESTIONS)
def test_answer_matches_hand_computed_rows(answers, key):
    assert_same_rows(answers[key].result(), CASES[key][-1])
