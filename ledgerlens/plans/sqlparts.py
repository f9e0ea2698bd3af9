"""SQL fragments shared by the SQL statements of the queries (DuckDB dialect)."""

#: UTC calendar date of a timestamp with time zone, without the session zone.
def utc_day_sql(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({col}) / 86400000000) AS INTEGER))"


def utc_month_sql(col: str) -> str:
    return f"CAST(date_trunc('month', {utc_day_sql(col)}) AS DATE)"


#: A transfer: recipient present and non-empty, value present and non-zero.
TRANSFER = "to_address IS NOT NULL AND to_address <> '' AND value IS NOT NULL AND value <> 0"
POSITIVE_TRANSFER = "to_address IS NOT NULL AND to_address <> '' AND value IS NOT NULL AND value > 0"
