"""DuckDB reference queries for the exact profiling jobs."""

from rowtide.jobs.billing_sql import union_per_source

_MAX_KEYS = union_per_source(
    "SELECT '{name}' AS table_name, '{key}' AS key_column, max({key}) AS max_key FROM {source}"
)
HIGH_WATER_MARKS = f"""
    SELECT *, if(table_name = 'db2.invoice', (SELECT max(row_version) FROM invoice), NULL)
              AS max_version
    FROM ({_MAX_KEYS})"""

SCHEMA_PROBE = union_per_source("""
    SELECT '{name}' AS table_name, cid + 1 AS column_no, name AS column_name,
           NOT EXISTS (FROM {source}) AS is_empty
    FROM pragma_table_info('{source}')""")

TEXT_WIDTH_PROFILE = union_per_source("""
    SELECT '{name}' AS table_name, name AS column_name,
           (SELECT count(*) FROM {source}) - count(value) AS n_null,
           max(length(value))::INT AS max_chars, max(strlen(value))::INT AS max_bytes,
           count(*) FILTER (strlen(value) > length(value)) AS n_multibyte,
           count(*) FILTER (strlen(value) > 255) AS n_too_wide
    FROM pragma_table_info('{source}')
    LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {source}) ON COLUMNS(*)) USING (name)
    WHERE type = 'VARCHAR' GROUP BY name""")

LATE_KEY_COMMITS = union_per_source("""
    SELECT '{name}' AS table_name, {key} AS key_value, date_created,
           min(date_created) OVER (
               ORDER BY {key} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken_at,
           (epoch_us(date_created) - epoch_us(overtaken_at)) // 1000000 AS delay_seconds
    FROM {source} QUALIFY date_created > overtaken_at""")
