"""DuckDB SQL equivalent of the live daily counts over the complete migration log."""

DAILY_COUNTS_SQL = (
    "SELECT event_date, direction, count(*) AS n_events FROM migration_log GROUP BY ALL"
)
