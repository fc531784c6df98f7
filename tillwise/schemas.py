"""Column names and schemas of the tables shared between jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tillwise.errors import DataError

RFM_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_basket",
    "max_basket",
    "avg_items_per_basket",
    "discount_ratio",
)
DIVERSITY_FEATURES = (
    "unique_brands",
    "brand_entropy",
    "top_brand_share",
    "unique_axes",
    "axe_entropy",
    "top_axe_share",
    "pct_discounted_txn",
    "icb_score",
)
CHANNEL_FEATURES = ("pct_estore", "nb_channels", "is_omnichannel")
MARKET_FEATURES = ("pct_exclusive", "pct_selective", "pct_house")
TEMPORAL_FEATURES = (
    "tenure_days",
    "avg_days_between_purchases",
    "purchase_regularity",
    "trend_spend_monthly",
)

# Card features, in the order used by scalers and centroids.
FEATURES = (
    RFM_FEATURES
    + DIVERSITY_FEATURES
    + CHANNEL_FEATURES
    + MARKET_FEATURES
    + TEMPORAL_FEATURES
)

# Cardholder attributes; never used for clustering.
ATTRIBUTES = (
    "gender",
    "age_category",
    "age_generation",
    "loyalty_status",
    "rfm_segment_id",
)

# Ticket line columns and their data types after parsing.
LINE_TYPES = {
    "card_code": "string",
    "ticket_id": "string",
    "transaction_date": "date",
    "material_code": "string",
    "brand": "string",
    "axe": "string",
    "market": "string",
    "channel": "string",
    "sales_eur": "double",
    "discount_eur": "double",
    "quantity": "double",
    "gender": "int",
    "age_category": "string",
    "age_generation": "string",
    "loyalty_status": "string",
    "rfm_segment_id": "bigint",
    "customer_city": "string",
    "store_city": "string",
    "country_code": "string",
    "subscription_date": "date",
    "first_purchase_id": "string",
    "first_purchase_date": "date",
    "first_material_code": "string",
    "first_axe": "string",
}
AMOUNT_COLUMNS = ("sales_eur", "discount_eur", "quantity")
REQUIRED_LINE_COLUMNS = ("card_code", "ticket_id", "transaction_date", *AMOUNT_COLUMNS)

PROFILE_TYPES = {
    "card_code": "string",
    **dict.fromkeys(FEATURES, "double"),
    **{name: LINE_TYPES[name] for name in ATTRIBUTES},
}

TICKET_FEED_TYPES = {
    "message_no": "bigint",
    "received_at": "timestamp",
    "sold_at": "timestamp",
    "card_code": "string",
    "ticket_id": "string",
    "channel": "string",
    "basket": (
        "array<struct<material_code: string, brand: string, axe: string,"
        " sales_eur: double, discount_eur: double, quantity: int>>"
    ),
}

MIGRATION_LOG_TYPES = {
    "event_no": "bigint",
    "card_code": "string",
    "ticket_id": "string",
    "event_date": "date",
    "from_cluster": "bigint",
    "to_cluster": "bigint",
    "direction": "string",
    "phase": "string",
    "event_type": "string",
}
# Event columns other than event_no, in the order returned by replay jobs.
EVENT_COLUMNS = (
    "card_code",
    "ticket_id",
    "phase",
    "event_date",
    "from_cluster",
    "to_cluster",
    "direction",
    "event_type",
)

MONTHLY_TOTAL_TYPES = {
    "card_code": "string",
    "sales_month": "date",
    **dict.fromkeys(("dimension", "item"), "string"),
    **dict.fromkeys(("n_lines", "n_online"), "bigint"),
    **dict.fromkeys(AMOUNT_COLUMNS, "double"),
    **dict.fromkeys(("first_date", "last_date"), "date"),
    "sales_to_date": "double",
}

# Columns that a marketing contact adds to its event.
CONTACT_TYPES = {
    "rule_no": "bigint",
    "action_text": "string",
    "contact_channel": "string",
    "due_date": "date",
}

# Values of a migration event's direction and event_type.
UPGRADE = "upgrade"
DOWNGRADE = "downgrade"
LATERAL = "lateral"
NEW_CLIENT = "new_client"
MIGRATION = "migration"
NEW_CLIENT_ASSIGNMENT = "new_client_assignment"

PLAYBOOK_TEXT_COLUMNS = ("title", "urgency", "contact_channel", "detail")

# The columns that batch jobs rely on in each input table. Raw lines are intentionally excluded: the data quality checks
# must be able to read a batch with missing columns.
TABLE_TYPES = {
    "export_records": {
        "record_no": "bigint",
        "file_name": "string",
        "record_text": "string",
    },
    "card_profiles": PROFILE_TYPES,
    "corrected_profiles": PROFILE_TYPES,
    "migration_log": MIGRATION_LOG_TYPES,
    "persona_names": {"cluster_id": "bigint", "persona_name": "string"},
    "crm_actions": {
        "direction": "string",
        "action_text": "string",
        "contact_channel": "string",
    },
    "playbook_entries": {
        "entry_no": "bigint",
        "cluster_id": "bigint",
        **dict.fromkeys(PLAYBOOK_TEXT_COLUMNS, "string"),
    },
    "advice_texts": {"advice_code": "string", "advice_text": "string"},
    "migration_rules": {
        "rule_no": "bigint",
        "from_cluster": "bigint",
        "to_cluster": "bigint",
        "action_text": "string",
        "contact_channel": "string",
        "delay_days": "int",
    },
}
OPTIONAL_COLUMNS = {
    "card_profiles": ATTRIBUTES,
    "corrected_profiles": ATTRIBUTES,
    "playbook_entries": PLAYBOOK_TEXT_COLUMNS[1:],
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ``DataError`` listing any ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise DataError(f"{table_name} lacks required columns: {', '.join(missing)}")
