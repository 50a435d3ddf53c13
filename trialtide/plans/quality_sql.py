"""SQL implementations of the data quality jobs."""

from trialtide.plans.quality import (
    ACTIVITY_LOGS,
    AUDITED_KEYS,
    MEASURES,
    NULL_CHECKED_TABLES,
)

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, field_name, total_rows, total_rows - filled AS null_count,
        null_count / nullif(total_rows, 0) AS null_share
    FROM (
        UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM {table})
        ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME field_name VALUE filled
    )""" for table in NULL_CHECKED_TABLES)

DUPLICATE_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, {key} AS key_value, count(*) AS key_rows,
        count(DISTINCT whole_row) AS distinct_rows,
        row_number() OVER (ORDER BY count(*) DESC, {key}) AS repeat_rank,
        (SELECT count(*) FROM {table}) AS table_rows,
        (SELECT count(DISTINCT {key}) FROM {table}) AS table_keys
    FROM {table} whole_row WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, key in AUDITED_KEYS.items()
)

ACTIVITY_EXTENT = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, '{user_col}' AS user_column, count(*) AS total_rows,
        count(DISTINCT {user_col}) AS distinct_users, min({time_col}) AS first_time, max({time_col}) AS last_time
    FROM {table}""" for table, user_col, time_col in ACTIVITY_LOGS)

MEASURE_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{metric}' AS metric, count(x) AS value_count, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {metric}::DOUBLE AS x FROM {table})"""
    for table, metrics in MEASURES.items()
    for metric in metrics
)
