"""Builders for small input tables. All codes, names and amounts are synthetic test data."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.schemas import ATTRIBUTES, FEATURES, LINE_TYPES, MIGRATION_LOG_TYPES

Row = dict[str, Any]

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TIMESTAMP = pa.timestamp("us", "UTC")
RAW_TYPES = {
    name: {"int": INT, "bigint": LONG}.get(dtype, TEXT)
    for name, dtype in LINE_TYPES.items()
}
BASKET_LINE_TYPES = dict(
    material_code=TEXT,
    brand=TEXT,
    axe=TEXT,
    sales_eur=DOUBLE,
    discount_eur=DOUBLE,
    quantity=INT,
)
SCHEMAS = {
    "ticket_lines": {"row_no": LONG, **RAW_TYPES},
    "export_records": dict(record_no=LONG, file_name=TEXT, record_text=TEXT),
    "ticket_feed": dict(
        message_no=LONG,
        received_at=TIMESTAMP,
        sold_at=TIMESTAMP,
        card_code=TEXT,
        ticket_id=TEXT,
        channel=TEXT,
        basket=pa.list_(pa.struct(BASKET_LINE_TYPES)),
    ),
    "card_profiles": {
        "card_code": TEXT,
        **dict.fromkeys(FEATURES, DOUBLE),
        **{a: RAW_TYPES[a] for a in ATTRIBUTES},
    },
    "migration_log": {
        name: {"bigint": LONG, "date": pa.date32()}.get(dtype, TEXT)
        for name, dtype in MIGRATION_LOG_TYPES.items()
    },
    "segment_scaler": dict(
        feature=TEXT, feature_pos=INT, feature_mean=DOUBLE, feature_scale=DOUBLE
    ),
    "segment_centroids": dict(cluster_id=LONG, centroid=pa.list_(DOUBLE)),
    "persona_names": dict(cluster_id=LONG, persona_name=TEXT),
    "crm_actions": dict(
        direction=TEXT, action_label=TEXT, action_text=TEXT, contact_channel=TEXT
    ),
    "playbook_entries": dict(entry_no=LONG, cluster_id=LONG, title=TEXT),
    "migration_rules": dict(
        rule_no=LONG,
        from_cluster=LONG,
        to_cluster=LONG,
        action_text=TEXT,
        contact_channel=TEXT,
        delay_days=INT,
    ),
}


def write_file(path: Path, table: str, rows: list[Row]) -> None:
    """Write a table's rows to one Parquet file. Missing sequence numbers default to the row's 1-based position."""
    first_column = next(iter(SCHEMAS[table]))
    if first_column.endswith("_no"):
        rows = [
            {first_column: seq_no} | row for seq_no, row in enumerate(rows, start=1)
        ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), path)


def write_tables(folder: Path, **tables: list[Row]) -> Path:
    """Write each table to ``<folder>/<name>.parquet`` and return the folder."""
    for name, rows in tables.items():
        write_file(folder / f"{name}.parquet", name, rows)
    return folder


def make_line(
    card: str | None,
    ticket: str | None,
    day: str | None,
    sales: Any = 10,
    discount: Any = 0,
    **overrides: Any,
) -> Row:
    """Build a raw ticket line."""
    amounts = {"sales_eur": sales, "discount_eur": discount, "quantity": 1}
    raw_amounts = {
        name: None if value is None else str(value) for name, value in amounts.items()
    }
    return (
        {
            "card_code": card,
            "ticket_id": ticket,
            "transaction_date": day,
            "channel": "STORE",
        }
        | raw_amounts
        | overrides
    )


def make_profile(card: str, **values: Any) -> Row:
    """Build a card profile row whose features default to 0."""
    return {"card_code": card} | dict.fromkeys(FEATURES, 0.0) | values


def make_event(
    card: str,
    day: str,
    origin: int | None,
    target: int,
    direction: str,
    **overrides: Any,
) -> Row:
    """Build a migration log row."""
    return {
        "card_code": card,
        "ticket_id": "t",
        "event_date": date.fromisoformat(day),
        "from_cluster": origin,
        "to_cluster": target,
        "direction": direction,
        "phase": "simulation_jul_sep" if day <= "2024-09-30" else "simulation_oct_dec",
        "event_type": (
            "new_client_assignment" if direction == "new_client" else "migration"
        ),
    } | overrides


def make_message(
    message_no: int,
    card: str | None,
    ticket: str | None,
    sale_time: str,
    delay: timedelta,
    *amounts: tuple,
) -> Row:
    """Build a ticket feed message with one basket line per ``(sales, discount)`` pair."""
    sold_at = datetime.fromisoformat(sale_time).replace(tzinfo=UTC)
    return {
        "message_no": message_no,
        "received_at": sold_at + delay,
        "sold_at": sold_at,
        "card_code": card,
        "ticket_id": ticket,
        "channel": "STORE",
        "basket": [
            {"sales_eur": sales, "discount_eur": discount}
            for sales, discount in amounts
        ],
    }


def make_spend_model(spend_by_cluster: dict[int, float]) -> dict[str, list[Row]]:
    """Build the model tables: an identity scaler and centroids that differ only in spend."""
    return {
        "segment_scaler": [
            {
                "feature": name,
                "feature_pos": position,
                "feature_mean": 0.0,
                "feature_scale": 1.0,
            }
            for position, name in enumerate(FEATURES, start=1)
        ],
        "segment_centroids": [
            {
                "cluster_id": cluster_id,
                "centroid": [spend * (name == "monetary") for name in FEATURES],
            }
            for cluster_id, spend in spend_by_cluster.items()
        ],
    }
