"""A complete set of small synthetic input tables with deliberately dirty data.

One hot card key accounts for a third of the rows, a third of the lines are free gifts, and nullable columns are
frequently null.
"""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

from tests.tables import (
    Row,
    make_event,
    make_line,
    make_message,
    make_profile,
    write_tables,
)
from tillwise.schemas import FEATURES, LINE_TYPES

WALK_IN_CARD = "9007199254740993"
CARD_CODES = [str(-(2**62) + offset) for offset in range(70)]
EDGE_CASE_CARD_CODES = [
    None,
    "",
    "  ",
    f" {WALK_IN_CARD} ",
    f"{WALK_IN_CARD}.0",
    "9.0072E+15",
    "TMP17",
    "-0.5",
    "007",
    "1e38",
]
CLUSTER_IDS = [0, 1, 2, 4, 7, 12]
EDGE_CASE_DATES = [
    None,
    "",
    "pending",
    "02/29/2025",
    "13/01/2025",
    "2025-08-03",
    "2025-02-30",
    " 8/3/2025",
    "8/3/25",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "x",
    "NaN",
    "14,90",
    "-12.5",
    " 7.5 ",
    "1e1",
    "1e999",
    "+.5",
    "5d",
    "-0.00",
]
BRANDS = [
    "ALVA",
    "Alva",
    "ALVA ",
    'ORME "N°4"',
    "LUNE, ATELIER",
    "ÉCLAT",
    "花",
    "\U0001f484",
    "Ａ",
    "",
    None,
]
AXES = [
    "MAKE UP",
    "MAEK UP",
    " MAEK UP ",
    "SKINCARE",
    "SKINCARE ",
    "FRAGRANCE",
    "bath",
    " ",
    None,
]
MARKETS = ["EXCLUSIVE", "SELECTIVE", "HOUSE", "OTHERS", "Selective", "HOUSE ", "", None]
CHANNELS = [
    "STORE",
    "STORE",
    "ESTORE",
    "E-Store",
    "Online",
    "estore pickup",
    "APP",
    "",
    None,
]
CITIES = [f"Town {number}" for number in range(18)] + ["town 1", "x" * 3000, "", None]


def write_edge_case_tables(folder: Path, seed: int = 7) -> Path:
    """Write all input tables into ``folder``."""
    rng = random.Random(seed)
    lines = _generate_ticket_lines(rng)
    return write_tables(
        folder,
        ticket_lines=rng.sample(lines, len(lines)),
        export_records=_generate_export_records(rng, lines),
        ticket_feed=_generate_feed_messages(rng),
        card_profiles=_generate_profiles(rng),
        migration_log=_generate_migration_log(rng),
        **_model(rng),
        **_build_lookup_tables(),
    )


def _random_card_code(rng: random.Random) -> str | None:
    return rng.choices(
        [WALK_IN_CARD, rng.choice(CARD_CODES), rng.choice(EDGE_CASE_CARD_CODES)],
        [33, 60, 7],
    )[0]


def _generate_ticket_lines(rng: random.Random) -> list[Row]:
    boundary_dates = [
        date(2025, 6, 30),
        date(2025, 9, 30),
        date(2025, 10, 31),
        date(2025, 12, 31),
    ]
    lines = []
    for _ in range(520):
        card_code = _random_card_code(rng)
        ticket_id = rng.choices(
            [str(rng.randrange(400)), rng.choice([None, "", " 5"])], [12, 1]
        )[0]
        ticket_date = rng.choices(
            [
                date(2025, 2, 1) + timedelta(rng.randrange(340)),
                rng.choice(boundary_dates),
            ],
            [4, 1],
        )[0]
        for _ in range(rng.choice([1, 1, 2, 3, 5])):
            day = ticket_date + timedelta(rng.random() < 0.25)
            date_str = rng.choices(
                [f"{day:%m/%d/%Y}", f"{day.month}/{day.day}/{day.year}", None],
                [8, 3, 1],
            )[0]
            sales = rng.choices(
                [rng.choice([10, 25, 99.99, 240]), 0, rng.choice(EDGE_CASE_AMOUNTS)],
                [6, 3, 1],
            )[0]
            discount = rng.choices(
                [0, rng.choice([1.5, 4, 30]), rng.choice(EDGE_CASE_AMOUNTS)], [5, 4, 1]
            )[0]
            row = make_line(
                card_code,
                ticket_id,
                date_str or rng.choice(EDGE_CASE_DATES),
                sales,
                discount,
                **_generate_line_details(rng),
            )
            lines += [row] * rng.choices([1, 3], [20, 1])[0]
    row_numbers = rng.sample(range(-50, 10**7), len(lines))
    return [row | {"row_no": row_number} for row, row_number in zip(lines, row_numbers)]


def _generate_line_details(rng: random.Random) -> Row:
    values_by_column = {
        "quantity": ["1", "2", "3", *EDGE_CASE_AMOUNTS[:6]],
        "material_code": ["0001", "0420", "", None],
        "brand": BRANDS,
        "axe": AXES,
        "first_axe": AXES,
        "market": MARKETS,
        "channel": CHANNELS,
        "gender": [1, 2, 99999, None],
        "age_category": ["15-24", "60+", " ", "", None],
        "age_generation": ["Gen X", "Gen Z", "", None],
        "loyalty_status": ["OPAL", "PEARL", "", None],
        "rfm_segment_id": [1, 5, None],
        "customer_city": CITIES,
        "store_city": CITIES,
        "country_code": ["FR", "FR", "BE", None],
        "subscription_date": ["1/2/2020", "00/00/0000", *EDGE_CASE_DATES],
        "first_purchase_date": ["02/29/2024", *EDGE_CASE_DATES],
    }
    return {column: rng.choice(values) for column, values in values_by_column.items()}


def _generate_export_records(rng: random.Random, lines: list[Row]) -> list[Row]:
    columns = list(LINE_TYPES)
    headers_by_file = {
        "plain.csv": columns,
        "shuffled.csv": rng.sample(columns, len(columns)),
        "both channels.csv": [*columns, "store_type_app"],
        "few.csv": [
            "sales_eur",
            "store_type_app",
            "ticket_id",
            "remark",
            "transaction_date",
            "card_code",
        ],
        "no_sales.csv": [column for column in columns if column != "sales_eur"],
    }
    records = [("header_only.csv", columns)] + list(headers_by_file.items())
    for row in rng.sample(lines, 300):
        file_name = rng.choice(list(headers_by_file))
        fields = [
            (row | {"store_type_app": rng.choice(CHANNELS)}).get(column)
            for column in headers_by_file[file_name]
        ]
        records.append(
            (file_name, rng.choices([fields, fields[:-3], [*fields, ""]], [8, 1, 1])[0])
        )
    return [
        {"file_name": file_name, "record_text": to_csv_record(fields)}
        for file_name, fields in records
    ]


def to_csv_record(fields: list) -> str:
    """Serialize the fields as one CSV record using the standard library."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_feed_messages(rng: random.Random) -> list[Row]:
    delays = [timedelta(hours=hours) for hours in (-1, 0, 0, 0, 1, 30, 48, 200)] + [
        timedelta(hours=48, microseconds=1)
    ]
    sale_dates = [
        "2025-06-30",
        "2025-07-01",
        "2025-09-29",
        "2025-09-30",
        "2025-10-01",
        "2025-12-31",
        "2026-01-01",
    ]
    message_ids = rng.sample(range(10_000), 1000)
    messages = []
    for ticket_id in range(330):
        card_code = _random_card_code(rng)
        sold_at = f"{rng.choice(sale_dates)}T{rng.choice(['00:00:00', '12:00:00', '23:59:59'])}"
        for _ in range(rng.choices([1, 3], [5, 1])[0]):
            amounts = [
                (
                    rng.choice([0.0, 0.0, 19.9, 250.0, -5.0, None]),
                    rng.choice([0.0, 3.0, -1.0, None]),
                )
            ] * 2
            amounts += [(rng.choice([0.0, 60.0]), 2.0)]
            message = make_message(
                message_ids.pop(),
                card_code,
                str(ticket_id),
                sold_at,
                rng.choice(delays),
                *amounts[rng.randrange(3) :],
            )
            invalid_fields = [
                {"sold_at": None},
                {"basket": None},
                {"basket": []},
                {"basket": [None]},
                {"ticket_id": ""},
            ]
            message |= {"channel": rng.choice(CHANNELS)} | rng.choices(
                [{}, rng.choice(invalid_fields)], [12, 1]
            )[0]
            messages += [message] * rng.choices([1, 2], [8, 1])[0]
    return rng.sample(messages, len(messages))


def _generate_profiles(rng: random.Random) -> list[Row]:
    feature_options = dict.fromkeys(FEATURES, (0.0, 0.1, 0.25, 0.5, 0.9, 1.0)) | {
        "recency_days": (0.0, 30.0, 90.0, 91.0, 200.0),
        "frequency": (0.0, 1.0, 2.0, 5.0, 13.0),
        "avg_basket": (0.0, 20.0, 55.5, 130.0),
        "unique_brands": (0.0, 1.0, 4.0),
        "unique_axes": (0.0, 1.0, 1.0, 2.0, 8.0, 9.0),
        "icb_score": (0.0, 12.5, 30.0, 30.1, 60.0, 70.0, 100.0, 101.0),
        "is_omnichannel": (0.0, 1.0),
        "nb_channels": (1.1,),
        "pct_house": (None,),
        "tenure_days": (0.0, 10.0, 250.0),
        "trend_spend_monthly": (-300.0, -5.0, -5.1, 0.0, 12.0),
    }
    cardholder_options = {
        "gender": (1, 2, 3, None),
        "age_generation": ("Gen X", "Unknown", "", None),
        "rfm_segment_id": (1, 2, 9, None),
    }
    profiles = []
    for card_code in [*CARD_CODES[25:], *(f"gone-{number}" for number in range(110))]:
        features = {
            name: rng.choice(options) for name, options in feature_options.items()
        }
        features["monetary"] = rng.choice(
            [0.0, 100.0, round(rng.lognormvariate(5, 1), 2)]
        )
        features = {
            name: None if rng.random() < 0.08 else value
            for name, value in features.items()
        }
        profiles.append(
            make_profile(
                card_code,
                **features,
                **{
                    name: rng.choice(options)
                    for name, options in cardholder_options.items()
                },
            )
        )
    return profiles


def _model(rng: random.Random) -> dict[str, list[Row]]:
    scale_overrides = {
        "monetary": 300,
        "avg_basket": 50,
        "recency_days": 60,
        "tenure_days": 100,
        "icb_score": 40,
        "frequency": 5,
    }
    scales = [
        float(scale_overrides.get(name, 150 if name == "trend_spend_monthly" else 2))
        for name in FEATURES
    ]
    scaler_rows = [
        {
            "feature": name,
            "feature_pos": position,
            "feature_mean": scale / 2,
            "feature_scale": scale,
        }
        for position, (name, scale) in enumerate(zip(FEATURES, scales), start=1)
    ]
    centroids = {
        cluster_id: [rng.gauss(0, 0.25) for _ in FEATURES] for cluster_id in CLUSTER_IDS
    }
    # Two clusters stay empty: 7 duplicates the centroid of 2 and loses the tie-break, and 12 is far from every card.
    centroids |= {7: centroids[2], 12: [-90.0] * len(FEATURES)}
    return {
        "segment_scaler": rng.sample(scaler_rows, len(scaler_rows)),
        "segment_centroids": [
            {"cluster_id": cluster_id, "centroid": centroids[cluster_id]}
            for cluster_id in reversed(CLUSTER_IDS)
        ],
    }


def _generate_migration_log(rng: random.Random) -> list[Row]:
    events = []
    for _ in range(260):
        card_code = rng.choices([WALK_IN_CARD, rng.choice(CARD_CODES)], [1, 2])[0]
        event_date = date(2024, 9, 10) + timedelta(
            rng.choice([0, 1, 5, 19, 20, 21, 22, 60])
        )
        direction = rng.choice(
            [
                "upgrade",
                "upgrade",
                "downgrade",
                "downgrade",
                "new_client",
                "Downgrade",
                "lateral",
            ]
        )
        from_cluster = rng.choice([*CLUSTER_IDS, 99, None])
        to_cluster = rng.choice([*CLUSTER_IDS, 99])
        events += [
            make_event(
                card_code, event_date.isoformat(), from_cluster, to_cluster, direction
            )
        ] * rng.choices([1, 2], [8, 1])[0]
    return rng.sample(events, len(events))


def _build_lookup_tables() -> dict[str, list[Row]]:
    rules = [
        (0, 1, "Mail", 3),
        (None, 2, None, None),
        (0, 1, "Call", 1),
        (99, 4, "Text", 0),
    ]
    return {
        "persona_names": [
            {"cluster_id": cluster_id, "persona_name": name}
            for cluster_id, name in {
                0: 'The "Regulars"',
                2: "Flâneurs",
                50: "Retired",
            }.items()
        ],
        "crm_actions": [
            {
                "direction": direction,
                "action_label": "-",
                "action_text": f"On {direction}",
                "contact_channel": "Post",
            }
            for direction in ("downgrade", "lateral")
        ],
        "playbook_entries": [
            {"entry_no": entry_no, "cluster_id": cluster_id, "title": title}
            for entry_no, cluster_id, title in [
                (9, 1, "A"),
                (2, 1, "B"),
                (5, 1, "A"),
                (1, 4, "C"),
                (3, 50, "D"),
            ]
        ],
        "migration_rules": [
            {
                "from_cluster": from_cluster,
                "to_cluster": to_cluster,
                "action_text": f"By {channel}",
            }
            | {"contact_channel": channel, "delay_days": delay_days}
            for from_cluster, to_cluster, channel, delay_days in rules
        ],
    }
