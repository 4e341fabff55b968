"""The day-range rerun stated in plain SQL (DuckDB dialect)."""

from tillbook.plans.sales_sql import DAILY_CITY_SALES_SQL

FILE_DAY = (
    "CAST(try_strptime(nullif(regexp_extract(source_file, 'orders_(\\d{4}-\\d{2}-\\d{2})', 1), ''), "
    "'%Y-%m-%d') AS DATE)"
)


def day_range_sql(first_day: str, last_day: str) -> str:
    subset = (
        f"FROM (SELECT * FROM order_records WHERE {FILE_DAY} "
        f"BETWEEN DATE '{first_day}' AND DATE '{last_day}')"
    )
    return DAILY_CITY_SALES_SQL.replace("FROM order_records", subset)


DAILY_SALES_DAY_RANGE_SQL = day_range_sql("2025-03-10", "2025-03-16")
