"""DuckDB SQL equivalents of the ``ingest`` jobs. Constants ending in ``_CTE`` are reused by other modules."""

from tillwise.schemas import LINE_TYPES


def parse_us_date_sql(expr: str) -> str:
    """Return SQL that parses a month/day/year string as a date."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}}') AND NOT suffix({expr}, '0000')
        THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"""


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite number."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def normalise_code_sql(expr: str) -> str:
    """Return SQL that normalises an ID to its canonical form."""
    return rf"""(
        SELECT CASE
            WHEN digits = '' THEN nullif(code, '')
            WHEN significant = '' OR n_whole <= 0 THEN '0'
            WHEN n_whole > 38 THEN code
            ELSE minus || left(significant || repeat('0', 38), n_whole::INT) END
        FROM (
            SELECT trim({expr}, ' ') AS code,
                regexp_extract(code, '^(?:\+|(-))?(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))?$', ['m', 'w', 'f', 'e']) AS part,
                coalesce(part['m'], '') AS minus,
                concat(part['w'], part['f']) AS digits,
                ltrim(digits, '0') AS significant,
                length(part['w']) - (length(digits) - length(significant))
                    + coalesce(TRY_CAST(part['e'] AS DOUBLE), 0) AS n_whole
        )
    )"""


CLEAN_LINES_SQL = f"""
SELECT *, sales_eur - discount_eur AS net_spend
FROM (
    SELECT row_no,
        nullif(trim(card_code, ' '), '') AS card_code,
        nullif(ticket_id, '') AS ticket_id,
        {parse_us_date_sql("transaction_date")} AS transaction_date,
        nullif(material_code, '') AS material_code,
        nullif(brand, '') AS brand,
        CASE trim(axe, ' ') WHEN 'MAEK UP' THEN 'MAKE UP' ELSE nullif(trim(axe, ' '), '') END AS axe,
        nullif(market, '') AS market,
        nullif(channel, '') AS channel,
        greatest(0, {parse_number_sql("sales_eur")}) AS sales_eur,
        greatest(0, {parse_number_sql("discount_eur")}) AS discount_eur,
        greatest(0, {parse_number_sql("quantity")}) AS quantity,
        nullif(gender, 99999) AS gender,
        coalesce(nullif(age_category, ''), 'Unknown') AS age_category,
        coalesce(nullif(age_generation, ''), 'Unknown') AS age_generation,
        nullif(loyalty_status, '') AS loyalty_status,
        rfm_segment_id,
        nullif(customer_city, '') AS customer_city,
        nullif(store_city, '') AS store_city,
        nullif(country_code, '') AS country_code,
        {parse_us_date_sql("subscription_date")} AS subscription_date,
        nullif(first_purchase_id, '') AS first_purchase_id,
        {parse_us_date_sql("first_purchase_date")} AS first_purchase_date,
        nullif(first_material_code, '') AS first_material_code,
        CASE trim(first_axe, ' ') WHEN 'MAEK UP' THEN 'MAKE UP' ELSE nullif(trim(first_axe, ' '), '') END AS first_axe
    FROM ticket_lines
)
WHERE transaction_date IS NOT NULL
"""
LINES_CTE = f"lines AS ({CLEAN_LINES_SQL})"

HARMONISED_LINES_SQL = rf"""
SELECT * FROM (
    SELECT row_no,
        {normalise_code_sql("raw.card_code")} AS card_code,
        {normalise_code_sql("raw.ticket_id")} AS ticket_id,
        CASE WHEN regexp_full_match(transaction_date, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST(transaction_date AS DATE)
            ELSE {parse_us_date_sql("transaction_date")} END AS transaction_date,
        brand, axe, market, channel, sales_eur, discount_eur, quantity
    FROM ticket_lines raw
)
WHERE transaction_date >= DATE '2025-07-01'
"""


def _build_export_column_sql(name: str, dtype: str) -> str:
    header_sql = (
        "if('store_type_app' IN headings, 'store_type_app', 'channel')"
        if name == "channel"
        else f"'{name}'"
    )
    field_sql = f"nullif(fields[list_position(headings, {header_sql})], '')"
    integer_sql = rf"CASE WHEN regexp_full_match({field_sql}, ' *[+-]?\d+ *') THEN TRY_CAST({field_sql} AS {dtype}) END"
    value_sql = {
        "string": field_sql,
        "date": parse_us_date_sql(field_sql),
        "double": parse_number_sql(field_sql),
    }.get(dtype, integer_sql)
    return f"{value_sql} AS {name}"


EXPORT_LINES_SQL = f"""
WITH records AS (
    SELECT record_no, file_name,
        list_transform(
            regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM export_records
), headers AS (
    SELECT file_name, min(record_no) AS header_no, arg_min(fields, record_no) AS headings FROM records GROUP BY ALL
)
SELECT record_no, file_name, {", ".join(_build_export_column_sql(name, dtype) for name, dtype in LINE_TYPES.items())}
FROM records JOIN headers USING (file_name)
WHERE record_no > header_no AND len(fields) <= len(headings)
    AND list_has_all(headings, ['card_code', 'ticket_id', 'transaction_date', 'sales_eur'])
"""
