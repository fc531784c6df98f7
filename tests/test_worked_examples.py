"""Test reports against hand-calculated results for a small synthetic shop dataset.

Cards a and b are in segment 0, c in 1 and d in 2; segment 3 has no cards. Card a is exactly at the dormant and
declining thresholds, and b is just past them.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import sqrt

import pytest

from tests.support import collect_by_key
from tests.tables import (
    make_event,
    make_line,
    make_profile,
    make_spend_model,
    write_tables,
)
from tillwise.errors import DataError
from tillwise.operators.personas import ADVICE_TEXTS
from tillwise.plans import (
    exploration,
    features,
    migrations,
    personas,
    quality,
    replay,
    value,
)
from tillwise.sources.tables import Inputs, read_table

STORED_FEATURES = {
    "monetary": (1200.0, 800.0, 100.0, None),
    "avg_basket": (100.0, 200.0, 50.0, 0.0),
    "frequency": (12.0, 4.0, 2.0, 0.0),
    "tenure_days": (365.25, 730.5, 10.0, 0.0),
    "recency_days": (90.0, 91.0, 120.0, None),
    "trend_spend_monthly": (-5.0, -6.0, 300.0, 0.0),
    "discount_ratio": (0.25, 0.25, 0.0, 0.0),
    "unique_axes": (3.0, 1.0, 1.0, 9.0),
    "unique_brands": (4.0, 2.0, 1.0, 0.0),
    "brand_entropy": (2.0, 1.0, 0.0, 0.0),
    "axe_entropy": (1.0, 0.0, 0.0, 0.0),
    "top_brand_share": (0.0, 0.0, 1.0, 0.0),
    "icb_score": (70.0, 30.0, None, 0.0),
    "is_omnichannel": (1.0, 0.0, 0.0, 0.0),
    "pct_estore": (0.5, 0.5, 1.0, 0.0),
    "pct_exclusive": (0.0, 0.0, 0.5, 0.0),
    "pct_selective": (0.0, 0.0, 0.25, 0.0),
    "gender": (1, 2, None, 2),
    "age_generation": ("X", "Y", "Y", None),
    "rfm_segment_id": (1, 1, 2, None),
}
LINE_DETAIL_COLUMNS = (
    "brand",
    "axe",
    "market",
    "channel",
    "gender",
    "customer_city",
    "country_code",
    "store_city",
)
LINES = [
    (
        ("a", "t1", "6/30/2025", 30, 3),
        ("B", "MAEK UP", "EXCLUSIVE", "STORE", 2, "Lyon", "FR"),
    ),
    (
        (" a", "t1", "7/1/2025", 30),
        ("A", "SKINCARE", "exclusive", "E-Store", 1, "lyon", "FR"),
    ),
    (("a", None, "7/1/2025", 20), (None, None, "HOUSE", "APP", 99999, "Lyon", "FR")),
    (
        ("c", "t2", "12/1/2025", 600),
        ("A", "FRAGRANCE", "SELECTIVE", "STORE", None, "Lyon", "BE", "Nice"),
    ),
    (("7.0", "t1", "1/5/2025", -5), ("B", "")),
    (("b", "t3", "2025-08-01", "14,90"), ()),
    (("7", "t4", ""), ()),
    (("new", "t5", "12/2/2025", 600), ("A", "FRAGRANCE", None, None)),
    (("new", None, "1/3/2026", 0), ("B", None, None, None)),
]
MIGRATION_LOG = [
    make_event("a", "2024-09-29", 0, 1, "downgrade"),
    make_event("a", "2024-09-29", 0, 1, "downgrade"),
    make_event("c", "2024-10-02", 1, 2, "downgrade"),
    make_event("b", "2024-09-30", 3, 0, "downgrade"),
    make_event("x", "2024-09-30", None, 1, "new_client"),
    make_event("c", "2024-09-30", 2, 1, "upgrade"),
]
SEP_29 = date(2024, 9, 29)
SEP_30 = date(2024, 9, 30)
OCT_1 = date(2024, 10, 1)
OCT_2 = date(2024, 10, 2)

# Maps each report to its expected row count and the leading column values of some or all rows.
EXPECTED = {
    quality.raw_column_profile: (
        24,
        [
            ("card_code", 9, 0, 0, 7),
            ("axe", 9, 5, 500 / 9, 3),
            ("gender", 9, 6, 600 / 9, 3),
        ],
    ),
    quality.repair_audit: (
        12,
        [
            ("axe", "typo", 1, 100 / 9),
            ("first_axe", "typo", 0, 0),
            ("gender", "sentinel", 1),
            ("age_category", "missing", 9, 100),
            ("transaction_date", "unreadable", 2),
            ("sales_eur", "unreadable", 1),
            ("sales_eur", "negative", 1),
        ],
    ),
    quality.axe_spellings: (
        6,
        [
            ("axe", "MAEK UP", "MAKE UP", 1, 100 / 9),
            ("axe", "", None, 1),
            ("axe", None, None, 4),
        ],
    ),
    quality.canonical_card_codes: (
        7,
        [(" a", "a", 1, 2, True), ("a", "a", 2, 2, True), ("7.0", "7", 1, 2, False)],
    ),
    quality.split_overlap: (1, [(2, 5, 2, 3, 1, 50, 100 / 3)]),
    features.channel_features: (4, [("a", 1, 3, 1), ("c", 0, 1, 0), ("new", 0, 0, 0)]),
    features.market_features: (
        4,
        [("a", 0.375, 0, 0.25), ("c", 0, 1, 0), ("7.0", 0, 0, 0)],
    ),
    features.curiosity_index_equal_weights: (
        4,
        [("a", 100, 70, 70), ("b", 100 / 3, 30), ("c", 25 / 3, None, 25 / 3)],
    ),
    exploration.line_amount_statistics: (
        4,
        [
            (
                "sales_eur",
                7,
                1280,
                1280 / 7,
                sqrt((722_200 - 1280**2 / 7) / 6),
                0,
                10,
                30,
                315,
                600,
                100,
            ),
            ("quantity", 7, 7, 1, 0, 1, 1, 1, 1, 1, None),
            ("net_spend", 7, 1277),
        ],
    ),
    exploration.channel_summary: (
        3,
        [("STORE", 2, 3, 630, 315, 3 / 630), ("APP", 0, 1, 20, None, 0)],
    ),
    exploration.top_axes_per_channel: (
        3,
        [("STORE", 1, "FRAGRANCE", 600), ("STORE", 2, "MAKE UP", 30)],
    ),
    exploration.top_brands: (
        2,
        [("A", 1, 1230, 3, 410, 96.09375), ("B", 2, 30, 3, 30, 2.34375)],
    ),
    exploration.male_axe_spend: (2, [("MAKE UP", 1, 30), ("SKINCARE", 2, 30)]),
    exploration.geography_rankings: (
        5,
        [
            ("customer_city", 1, "Lyon", 2, 2, 650),
            ("customer_city", 2, "lyon", 1, 1, 30),
            ("store_city", 1, "Nice", 1, 1, 600),
            ("country_code", 1, "BE", 1, 1, 600),
            ("country_code", 2, "FR", 1, 1, 80),
        ],
    ),
    exploration.feature_statistics: (
        25,
        [
            (
                "monetary",
                3,
                700,
                sqrt(310_000),
                100,
                450,
                800,
                1000,
                1200,
                sqrt(310_000) / 700,
            ),
            ("pct_house", 4, 0, 0, 0, 0, 0, 0, 0, None),
        ],
    ),
    exploration.behaviour_histograms: (
        330,
        [
            ("trend_spend_monthly", 0, -6, -6 + 206 / 60, 2, 47.25, -2.5),
            ("icb_score", 49, 68.6, 70, 1, 25, 15),
        ],
    ),
    exploration.card_group_comparisons: (
        15,
        [
            ("gender", "monetary", 1, 2, 1, 25, 50, 1200, 400, 200),
            ("axes", "monetary", 2, 2, 0, 50, 50, 600, 450),
        ],
    ),
    exploration.generation_profile: (
        2,
        [("X", 1, 1, 1200), ("Y", 2, 2, 450, 125, 3, 0.125, 15)],
    ),
    exploration.legacy_segment_profile: (
        14,
        [(1, "monetary", 2, 50, 1000, 525, 1), (2, "monetary", 1, 25, 100, 525, 0)],
    ),
    exploration.behaviour_shares: (
        9,
        [
            ("single_brand", 1, 25),
            ("high_curiosity", 1),
            ("rising", 1),
            ("falling", 2),
            ("axes_1", 2),
            ("axes_8", 1),
        ],
    ),
    exploration.curiosity_bands: (2, [("0-30", 1, 800), ("60-70", 1, 1200)]),
    personas.segment_profiles: (
        3,
        [(0, 2, 50, 2000, 2000 / 21, 1, 90.5, 8, 1000), (2, 1, 25, 0, 0, 3, 0, 0, 0)],
    ),
    personas.segment_top_axe_brand: (
        3,
        [(0, "MAKE UP", 30, "A", 30), (1, "FRAGRANCE", 600), (2, *[None] * 4)],
    ),
    personas.segment_deltas: (
        48,
        [
            (0, "monetary", 1000, 525, 1100 / 3, 1900 / 21, 1900 / 11),
            (0, "pct_house", *[0] * 5),
        ],
    ),
    personas.segment_baseline_deltas: (
        32,
        [
            (1, "monetary", 1, 80, 525, -44_500 / 525),
            (1, "pct_house", 1, 0.25, 0, 0),
            (2, "recency_days", 1, 268, 75.25),
        ],
    ),
    personas.segment_recommendations: (
        3,
        [
            (0, "omnichannel", "flash_offers", "reactivation"),
            (1, "digital", "premium", "reactivation"),
            (2, "in_store", "loyalty_points", "onboarding"),
        ],
    ),
    personas.persona_advice_sheets: (
        11,
        [
            (
                0,
                3,
                "Regulars",
                "lifecycle",
                "reactivation",
                ADVICE_TEXTS["reactivation"],
                None,
                None,
            ),
            (1, 4, "Cluster 1", "playbook", None, None, 2, "Samples"),
            (1, 5, "Cluster 1", "playbook", None, None, 9, "Samples"),
        ],
    ),
    personas.segment_radar: (
        3,
        [
            (0, 1, 1, 1, 0, 0.5, 1, 0.375, 0),
            (1, 0.1, 0.25, 0, 0.375, 1, 0, 0, 1),
            (2, 0, 0, 0, 0, 0, 0, 0.3, 0.1),
        ],
    ),
    personas.segment_legacy_crosstab: (
        6,
        [("0", 1, 2, 2, 100), ("0", 2, 0, 2, 0), ("Total", 2, 1, 3, 100 / 3)],
    ),
    replay.seasonality_effect_on_migrations: (
        6,
        [
            ("none", "simulation_jul_sep", 0, 0, 0, 0, 0),
            ("none", "simulation_oct_dec", 1, 1, 0, 1, 1),
            ("mean_line", "simulation_oct_dec", 0, 0, 0, 0, 1),
            ("monthly_total", "simulation_oct_dec", 0, 0, 0, 0, 1),
        ],
    ),
    replay.migration_precursor_signals: (
        3,
        [("axe", "FRAGRANCE", 1, 1, 100), ("brand", "B", 2, 1, 50)],
    ),
    migrations.migration_rate_by_origin: (
        3,
        [(0, 2, 50, 1, 50), (1, 1, 25, 1, 100), (2, 1, 25, 1, 100)],
    ),
    migrations.migration_breakdown: (
        13,
        [
            ("total", "all", 6, 100, 4, SEP_29, OCT_2),
            ("flow", "0>1", 2, 100 / 3, 1),
            ("month", "2024-09", 5, 500 / 6, 4),
        ],
    ),
    migrations.migration_timeline: (
        5,
        [
            ("downgrade", SEP_29, 2, 2),
            ("downgrade", OCT_1, 0, 3),
            ("downgrade", OCT_2, 1, 4),
            ("upgrade", SEP_30, 1, 1),
        ],
    ),
    migrations.crm_event_savings: (
        5,
        [
            (2, "a", "downgrade", 1000, 63, 112, 3.5, 32),
            (4, "b", "downgrade", 525, 33.075, 58.8, 3.5, 16.8),
            (6, "c", "upgrade", 0, 0, 0, 2, 0),
        ],
    ),
    migrations.crm_campaign_returns: (
        12,
        [
            (
                SEP_30,
                "downgrade",
                3,
                159.075,
                282.8,
                10.5,
                80.8 / 3,
                272.3,
                27_230 / 10.5,
                -10.605,
            ),
            (SEP_29, "upgrade", 0, 0, 0, 0, 0, 0, None, 0),
            (OCT_1, "upgrade", 1, 0, 0, 2, 0, -2, -100, 0),
        ],
    ),
    migrations.top_churn_alerts: (
        3,
        [
            (0, 1, "Regulars", 1, 224),
            (1, 2, "Cluster 1", 1, 11.2),
            (3, 3, "Cluster 3", 1, 0),
        ],
    ),
    migrations.top_downgraded_cards: (
        4,
        [(1, 1, "a", 0, 1, 1000, 112, 32), (2, 2, "a"), (4, 3, "b"), (3, 4, "c")],
    ),
    migrations.scoped_migration_report: (
        (3 + 16 + 10 + 2 + 3) + (5 + 16 + 13 + 3 + 4),
        [
            ("jul_sep", "migration_timeline", "downgrade/2024-09-30", 1, 3, None),
            ("jul_sep", "migration_matrix", "1/2", 0),
            ("jul_dec", "migration_matrix", "1/2", 1),
            ("jul_sep", "migration_breakdown", "flow/0>1", 2, None, 40, 1),
            (
                "jul_sep",
                "top_churn_alerts",
                "3",
                None,
                None,
                None,
                1,
                2,
                "Cluster 3",
                0,
                None,
            ),
            (
                "jul_dec",
                "top_downgraded_cards",
                "3",
                None,
                None,
                None,
                None,
                4,
                None,
                None,
                11.2,
            ),
        ],
    ),
    migrations.look_up_card_history: (
        13,
        [
            ("jul_sep", " a", 2, "a", 0, 0.25, 0.5, 1, 365.25, 70, 4, 3, 2, SEP_29),
            (
                "jul_sep",
                "c",
                1,
                "c",
                1,
                0,
                1,
                0,
                10,
                0,
                1,
                1,
                6,
                SEP_30,
                2,
                1,
                "upgrade",
                MIGRATION_LOG[5]["phase"],
                "upgrade",
            ),
            (
                "jul_dec",
                "c",
                1,
                "c",
                1,
                0,
                1,
                0,
                10,
                0,
                1,
                1,
                6,
                SEP_30,
                2,
                1,
                "upgrade",
                MIGRATION_LOG[5]["phase"],
                "downgrade",
            ),
        ],
    ),
    value.segment_lifetime_value: (
        3,
        [
            (0, 1, 2, 1, 840, 840, 1680, 1000, 8, 0.84, 1.3, False),
            (1, 2, 1, 0.5, 1050, 1050, 1050, 100, 2, 10.5, 1.3, True),
            (2, 3, 1, 0.5, 0, 0, 0, 0, 0, None, 1.3, False),
        ],
    ),
    value.segment_value_quadrants: (
        3,
        [
            (0, 1000, 840, 1100 / 3, 630, True, True),
            (1, 100, 1050, 1100 / 3, 630, False, True),
        ],
    ),
    value.segment_revenue_at_risk: (
        3,
        [(0, 2, 1, 50, 800, 800 / 21, 3200 / 3, 1, 50, 800), (2, 1, *[0] * 8)],
    ),
    value.revenue_at_risk_summary: (
        1,
        [(4, 2100, 2, 900, 1, 800, 700 / 3, 100, 300 / 7, 24, 1, 24)],
    ),
    value.lapsed_cards: (2, [("b", 800, 91), ("d", 0, 0)]),
    value.growth_potential: (
        2,
        [
            ("cross_axe", 660, 2, 1, 450, 600, 150, 30),
            ("omnichannel", 450, 3, 1, 300, 1200, 900),
        ],
    ),
    value.upsell_base_by_segment: (
        3,
        [(0, 2, 1, 50, 1, 800, 30), (1, 1, 1, 100, 0, 0, 0), (2, 1, 0, 0, 0, 0, 0)],
    ),
    value.action_priorities: (
        4,
        [
            ("reactivation", 1, 2, 24, 1, 24, 24, 144),
            ("omnichannel", 2, 1, 90, 0.5, 8, 180),
            ("cross_axe", 3, 1, 30, 2, 6, 15),
            ("retention", 4, 1, 240, 2, 5.5, 120),
        ],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    playbook_rows = [
        dict(entry_no=entry_no, cluster_id=cluster, title="Samples")
        for entry_no, cluster in ((9, 1), (2, 1), (1, 3))
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        card_profiles=[
            make_profile(card, **dict(zip(STORED_FEATURES, values)))
            for card, *values in zip("abcd", *STORED_FEATURES.values())
        ],
        ticket_lines=[
            make_line(*purchase, **dict(zip(LINE_DETAIL_COLUMNS, details)))
            for purchase, details in LINES
        ],
        migration_log=MIGRATION_LOG,
        persona_names=[{"cluster_id": 0, "persona_name": "Regulars"}],
        playbook_entries=playbook_rows,
        **make_spend_model({0: 1000.0, 1: 100.0, 2: 0.0, 3: 5000.0}),
    )


@pytest.fixture(scope="module")
def results(spark, shop):
    """Yield a future per report. Reports run concurrently because query planning dominates their runtime."""
    with ThreadPoolExecutor(5) as pool:
        yield {
            report: pool.submit(
                lambda report_fn: report_fn(spark, shop).collect(), report
            )
            for report in EXPECTED
        }


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_matches_expected_values(results, report):
    rows, (expected_count, expected_prefixes) = (
        results[report].result(),
        EXPECTED[report],
    )
    assert len(rows) == expected_count
    for prefix in expected_prefixes:
        assert pytest.approx(prefix) in [
            row[: len(prefix)] for row in rows if row[0] == prefix[0]
        ]


def test_card_history_lookup_normalises_codes_and_rejects_unknown_cards(
    spark, tmp_path
):
    events = [make_event("4.25E+3", "2024-10-01", 1, 0, "upgrade")]
    write_tables(
        tmp_path,
        card_profiles=[make_profile("4250")],
        migration_log=events,
        **make_spend_model({0: 0.0}),
    )
    history_df = migrations.look_up_card_history(
        spark, tmp_path, " 4250.0", {"before": SEP_30, "after": "2024-10-01"}
    )
    rows = sorted(
        history_df.select(
            "scope", "card_code", "step_no", "event_no", "last_direction"
        ).collect()
    )
    assert rows == [
        ("after", "4250", 1, 1, "upgrade"),
        ("before", "4250", 0, None, None),
    ]
    with pytest.raises(DataError, match="matches no profile"):
        migrations.look_up_card_history(spark, tmp_path, "4251")


def test_rerun_overwrites_only_requested_scope_even_if_empty(spark, shop, tmp_path):
    migrations.scoped_migration_report(
        spark, shop, tmp_path, {"kept": OCT_2, "redone": OCT_2}
    )
    migrations.scoped_migration_report(
        spark, shop, tmp_path, {"redone": date(2020, 1, 1)}
    )
    report_dir = tmp_path / "migration_report"
    unchanged_df, overwritten_df = (
        read_table(spark, report_dir / scope, "top_churn_alerts")
        for scope in ("kept", "redone")
    )
    assert (unchanged_df.count(), overwritten_df.count(), overwritten_df.dtypes) == (
        3,
        0,
        unchanged_df.dtypes,
    )


def test_persona_reports_accept_baseline_and_advice_text_overrides(
    spark, shop, tmp_path
):
    deltas = collect_by_key(
        personas.segment_baseline_deltas(spark, shop, {"monetary": -40.0}),
        "cluster_id",
        "kpi",
    )
    assert [deltas[1, kpi]["delta_pct"] for kpi in ("monetary", "frequency")] == [
        300,
        0,
    ]

    (tmp_path / "texts.csv").write_text(
        "advice_code,advice_text\ndigital,Go online\npremium, \n"
    )
    sheets_df = personas.persona_advice_sheets(
        spark, Inputs(shop, {"advice_texts": tmp_path / "texts.csv"})
    )
    texts = dict(sheets_df.select("advice_code", "advice_text").collect())
    assert (texts["digital"], texts["premium"]) == (
        "Go online",
        ADVICE_TEXTS["premium"],
    )
