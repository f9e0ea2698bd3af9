"""Queries about scam revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import tables
from ledgerlens.operators import scams as ops
from ledgerlens.operators import suspects, trail
from ledgerlens.plans.sqlparts import utc_day_sql, utc_month_sql


def _inputs(spark: SparkSession, data_dir: str):
    return tables.transactions(spark, data_dir), tables.scam_registry(spark, data_dir)


def scam_addresses(spark: SparkSession, data_dir: str, status: str | None = None) -> DataFrame:
    """Distinct (scam_id, address) pairs of the registry."""
    return ops.scam_addresses(tables.scam_registry(spark, data_dir), status)


def scam_address_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed address with the one scam that owns it."""
    return ops.owners_of(tables.scam_registry(spark, data_dir)).select("address", "scam_id")


def scam_address_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive Wei received by every owned scam address."""
    return ops.scam_address_totals(*_inputs(spark, data_dir))


def scam_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total received per scam, zeros kept."""
    return ops.scam_totals(*_inputs(spark, data_dir))


def top_scams(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten scams with the most revenue."""
    return ops.top_scams(*_inputs(spark, data_dir), k=k)


def restrict_scams(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Registry rows of the chosen scams, by default the top ten."""
    tx, registry = _inputs(spark, data_dir)
    if ids is None:
        ids, ids_rows = ops.top_scams(tx, registry, k=10).select("scam_id"), 10
    else:
        ids_rows = None
    return ops.restrict_scams(registry, ids, ids_rows).select("entry_address", "id", "status", "addresses")


def scam_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every positive payment to an owned scam address."""
    tx, registry = _inputs(spark, data_dir)
    return ops.scam_payments(tx, ops.owners_of(registry))


def scam_monthly_revenue(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Monthly revenue of each of the top ten scams."""
    return ops.scam_monthly_revenue(*_inputs(spark, data_dir), ids=ids)


def scam_cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running monthly revenue of each of the top ten scams."""
    return ops.scam_cumulative_revenue(ops.scam_monthly_revenue(*_inputs(spark, data_dir)))


def offline_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and last payment month of every address of an offline scam."""
    return ops.offline_last_activity(*_inputs(spark, data_dir))


def scam_shutdown_overlap(spark: SparkSession, data_dir: str, focus_id: int | None = None,
                          month_of_year: int | None = 12) -> DataFrame:
    """Offline scams that went quiet in a month the top scam earned."""
    return ops.scam_shutdown_overlap(*_inputs(spark, data_dir), focus_id=focus_id,
                                     month_of_year=month_of_year)


def scam_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scams and revenue per scam category."""
    return ops.scam_category_revenue(*_inputs(spark, data_dir))


def scam_category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and payments per scam category and month."""
    return ops.scam_category_monthly_revenue(*_inputs(spark, data_dir))


def scam_shutdown_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a category's revenue changes when scams of that category shut down."""
    return ops.scam_shutdown_correlation(*_inputs(spark, data_dir))


def _pairs_sql(where: str = "TRUE") -> str:
    return f"""SELECT DISTINCT scam_id, address FROM (
        SELECT id AS scam_id, regexp_replace(a, '^\\s+|\\s+$', '', 'g') AS address
        FROM (SELECT id, unnest(addresses) AS a FROM scam_registry WHERE {where}))
      WHERE address IS NOT NULL AND address <> ''"""


def _owners_sql(where: str = "TRUE") -> str:
    return f"SELECT address, MAX(scam_id) AS scam_id FROM ({_pairs_sql(where)}) GROUP BY address"


_MONTH = utc_month_sql("t.block_timestamp")

SCAM_ADDRESSES_SQL = _pairs_sql()

SCAM_ADDRESS_OWNERS_SQL = _owners_sql()

SCAM_ADDRESS_TOTALS_SQL = f"""
SELECT o.scam_id, o.address, CAST(coalesce(SUM(t.value), 0) AS DECIMAL(38,0)) AS total_value
FROM ({_owners_sql()}) o LEFT JOIN eth_transactions t ON t.to_address = o.address AND t.value > 0
GROUP BY o.scam_id, o.address
"""

SCAM_TOTALS_SQL = f"""
SELECT scam_id, CAST(SUM(total_value) AS DECIMAL(38,0)) AS total_value
FROM ({SCAM_ADDRESS_TOTALS_SQL}) GROUP BY scam_id
"""

TOP_SCAMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, scam_id) AS INTEGER) AS rank, scam_id, total_value
FROM ({SCAM_TOTALS_SQL}) ORDER BY total_value DESC, scam_id LIMIT 10
"""

RESTRICT_SCAMS_SQL = f"""
SELECT entry_address, id, status, addresses FROM scam_registry
WHERE id IN (SELECT scam_id FROM ({TOP_SCAMS_SQL}))
"""

SCAM_PAYMENTS_SQL = f"""
SELECT o.scam_id, o.address, {_MONTH} AS month, t.value
FROM eth_transactions t JOIN ({_owners_sql()}) o ON t.to_address = o.address
WHERE t.value > 0
"""


def _monthly_sql(ids_sql: str) -> str:
    return f"""
SELECT o.scam_id, {_MONTH} AS month, SUM(t.value) AS total_value
FROM eth_transactions t JOIN ({_owners_sql(f'id IN ({ids_sql})')}) o ON t.to_address = o.address
WHERE t.value > 0 AND t.block_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def scam_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scams per category that still earn after so many days."""
    return ops.scam_survival(tables.transactions(spark, data_dir), tables.scam_registry(spark, data_dir))


def scam_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the income of scams went from address to address, and who holds it now."""
    return trail.scam_money_trail(tables.transactions(spark, data_dir), tables.contracts(spark, data_dir),
                                  ops.owners_of(tables.scam_registry(spark, data_dir)))


def scam_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims, income and dates of every known scam."""
    return ops.scam_report(*_inputs(spark, data_dir), tables.prices(spark, data_dir))


def suspected_scam_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each paid address behaves like known scam addresses."""
    tx, registry = _inputs(spark, data_dir)
    return suspects.suspected_scam_addresses(tx, ops.owners_of(registry))


SCAM_MONTHLY_REVENUE_SQL = _monthly_sql(f"SELECT scam_id FROM ({TOP_SCAMS_SQL})")

SCAM_CUMULATIVE_REVENUE_SQL = f"""
SELECT scam_id, month,
       CAST(SUM(total_value) OVER (PARTITION BY scam_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS cumulative_value
FROM ({SCAM_MONTHLY_REVENUE_SQL})
"""

OFFLINE_LAST_ACTIVITY_SQL = f"""
SELECT o.scam_id, o.address, SUM(t.value) AS total_value, MAX({_MONTH}) AS last_month
FROM eth_transactions t JOIN ({_owners_sql("status = 'Offline'")}) o ON t.to_address = o.address
WHERE t.value > 0 AND t.block_timestamp IS NOT NULL
GROUP BY 1, 2
"""

SCAM_SHUTDOWN_OVERLAP_SQL = f"""
WITH earning AS (SELECT DISTINCT month FROM ({_monthly_sql(f"SELECT scam_id FROM ({TOP_SCAMS_SQL}) WHERE rank = 1")}))
SELECT scam_id, MIN(last_month) AS offline_month
FROM ({OFFLINE_LAST_ACTIVITY_SQL})
WHERE last_month IN (SELECT month FROM earning) AND month(last_month) = 12
GROUP BY scam_id
"""

_CATEGORIES = "SELECT id AS scam_id, arg_min(category, entry_address) AS category FROM scam_registry GROUP BY id"

SCAM_CATEGORY_REVENUE_SQL = f"""
SELECT c.category, COUNT(*) AS scams, CAST(SUM(s.total_value) AS DECIMAL(38,0)) AS total_value
FROM ({SCAM_TOTALS_SQL}) s JOIN ({_CATEGORIES}) c ON c.scam_id = s.scam_id
GROUP BY c.category
"""

SCAM_CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT c.category, p.month, SUM(p.value) AS total_value, COUNT(*) AS payments
FROM ({SCAM_PAYMENTS_SQL}) p JOIN ({_CATEGORIES}) c ON c.scam_id = p.scam_id
WHERE p.month IS NOT NULL
GROUP BY 1, 2
"""

SCAM_REVENUE_BY_MONTH_SQL = f"""
SELECT scam_id, month, SUM(value) AS total_value
FROM ({SCAM_PAYMENTS_SQL}) WHERE month IS NOT NULL GROUP BY 1, 2
"""

SCAM_SHUTDOWN_CORRELATION_SQL = f"""
WITH p AS (SELECT s.scam_id, c.category, s.month, s.total_value FROM ({SCAM_REVENUE_BY_MONTH_SQL}) s
           JOIN ({_CATEGORIES}) c ON c.scam_id = s.scam_id),
span AS (SELECT category, CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month
         FROM p GROUP BY category),
closing AS (SELECT category, month, COUNT(*) AS n FROM (
              SELECT scam_id, category, MAX(month) AS month FROM p WHERE scam_id IN (
                SELECT id FROM scam_registry WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) IN ('offline', 'inactive'))
              GROUP BY 1, 2) GROUP BY 1, 2),
revenue AS (SELECT category, month, SUM(total_value) AS v FROM p GROUP BY 1, 2),
m AS (SELECT span.category, coalesce(closing.n, 0) AS x,
             CAST(lead(coalesce(v, 0)) OVER (PARTITION BY span.category ORDER BY span.month) - coalesce(v, 0) AS DOUBLE) AS y
      FROM span LEFT JOIN revenue USING (category, month) LEFT JOIN closing USING (category, month))
SELECT category, CAST(COUNT(y) AS INTEGER) AS months,
       CAST(coalesce(SUM(x) FILTER (WHERE y IS NOT NULL), 0) AS BIGINT) AS closures,
       CASE WHEN MIN(x) FILTER (WHERE y IS NOT NULL) < MAX(x) FILTER (WHERE y IS NOT NULL) AND MIN(y) < MAX(y)
            THEN corr(y, x) END AS correlation
FROM m GROUP BY category
"""

SCAM_SURVIVAL_SQL = f"""
WITH paid AS (SELECT o.scam_id, {utc_day_sql('t.block_timestamp')} AS day
              FROM eth_transactions t JOIN ({SCAM_ADDRESS_OWNERS_SQL}) o ON o.address = t.to_address
              WHERE t.value > 0 AND t.block_timestamp IS NOT NULL),
lives AS (SELECT scam_id, CAST(MAX(day) - MIN(day) AS INTEGER) AS days FROM paid GROUP BY 1),
scams AS (SELECT id, arg_min(category, entry_address) AS category,
                 bool_or(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) IN ('offline', 'inactive')) AS shut
          FROM scam_registry GROUP BY 1),
counts AS (SELECT category, days, COUNT(*) AS n, COUNT(*) FILTER (WHERE shut) AS ended
           FROM lives JOIN scams ON id = scam_id GROUP BY 1, 2),
risks AS (SELECT category, days, ended, CAST(SUM(n) OVER (PARTITION BY category ORDER BY days DESC) AS BIGINT) AS at_risk FROM counts)
SELECT category, days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY category ORDER BY days) AS survival
FROM risks WHERE ended > 0
"""

SCAM_REPORT_SQL = f"""
WITH paid AS (SELECT o.scam_id, t.from_address, t.value, t.block_timestamp, {utc_day_sql('t.block_timestamp')} AS day
              FROM eth_transactions t JOIN ({SCAM_ADDRESS_OWNERS_SQL}) o ON o.address = t.to_address WHERE t.value > 0),
quotes AS (SELECT {utc_day_sql('day')} AS day, price FROM eth_prices WHERE price IS NOT NULL),
sums AS (SELECT scam_id, COUNT(*) AS payments, CAST(SUM(value) AS DECIMAL(38,0)) AS total_value, MIN(block_timestamp) AS first_payment,
                MAX(block_timestamp) AS last_payment, SUM(CAST(value AS DOUBLE) / 1e18 * CAST(price AS DOUBLE)) AS loss_usd
         FROM paid ASOF LEFT JOIN quotes ON paid.day >= quotes.day GROUP BY 1),
victims AS (SELECT scam_id, COUNT(*) AS victims, COUNT(*) FILTER (WHERE scams > 1) AS repeat_victims
            FROM (SELECT scam_id, from_address, COUNT(*) OVER (PARTITION BY from_address) AS scams
                  FROM (SELECT DISTINCT scam_id, from_address FROM paid)) GROUP BY 1)
SELECT r.id AS scam_id, arg_min(r.category, r.entry_address) AS category,
       bool_or(lower(regexp_replace(r.status, '^\\s+|\\s+$', '', 'g')) IN ('offline', 'inactive')) AS closed,
       coalesce(any_value(v.victims), 0) AS victims, coalesce(any_value(v.repeat_victims), 0) AS repeat_victims,
       coalesce(any_value(s.payments), 0) AS payments, coalesce(any_value(s.total_value), 0) AS total_value,
       any_value(s.first_payment) AS first_payment, any_value(s.last_payment) AS last_payment, coalesce(any_value(s.loss_usd), 0) AS loss_usd
FROM scam_registry r LEFT JOIN sums s ON s.scam_id = r.id LEFT JOIN victims v ON v.scam_id = r.id GROUP BY r.id
"""
