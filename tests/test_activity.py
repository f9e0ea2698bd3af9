import pytest

from ledgerlens.plans import activity as q
from ledgerlens.plans import miners as m
from ledgerlens.plans import prices as p
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,sql", [
    (q.value_transfers, q.VALUE_TRANSFERS_SQL),
    (q.in_time_range, q.IN_TIME_RANGE_SQL),
    (q.received_totals, q.RECEIVED_TOTALS_SQL),
    (q.daily_value, q.DAILY_VALUE_SQL),
    (q.address_daily_received, q.ADDRESS_DAILY_RECEIVED_SQL),
    (q.top_fork_gainers, q.TOP_FORK_GAINERS_SQL),
    (q.fork_window_daily_value, q.FORK_WINDOW_DAILY_VALUE_SQL),
    (q.fork_period_comparison, q.FORK_PERIOD_COMPARISON_SQL),
    (q.monthly_tx_count, q.MONTHLY_TX_COUNT_SQL),
    (q.monthly_avg_value, q.MONTHLY_AVG_VALUE_SQL),
    (q.monthly_avg_gas_price, q.MONTHLY_AVG_GAS_PRICE_SQL),
    (q.monthly_summary, q.MONTHLY_SUMMARY_SQL),
    (m.miner_totals, m.MINER_TOTALS_SQL),
    (m.top_miners, m.TOP_MINERS_SQL),
    (m.monthly_gas_utilisation, m.MONTHLY_GAS_UTILISATION_SQL),
    (m.miner_monthly_share, m.MINER_MONTHLY_SHARE_SQL),
    (m.monthly_gas_market, m.MONTHLY_GAS_MARKET_SQL),
    (m.ledger_completeness, m.LEDGER_COMPLETENESS_SQL),
    (p.fork_price_effect, p.FORK_PRICE_EFFECT_SQL),
    (p.top_fork_profits, p.TOP_FORK_PROFITS_SQL),
])
def test_activity_queries_match_sql(spark, scale, query, sql):
    assert_matches_sql(query(spark, data_dir(scale)), sql, data_dir(scale))


def test_fork_comparison_keeps_empty_periods(spark):
    # A fork far outside the ledger's history leaves both periods empty.
    rows = q.fork_period_comparison(spark, data_dir("sf0.001"), fork="2030-01-01").collect()
    assert sorted(r["period"] for r in rows) == ["after", "before"]
    assert all(r["tx_count"] == 0 and r["avg_gas_price"] is None for r in rows)


def test_received_totals_conserve_value(spark):
    d = data_dir("odd")
    total = q.received_totals(spark, d).agg({"total_value": "sum"}).first()[0]
    moved = q.value_transfers(spark, d).agg({"value": "sum"}).first()[0]
    assert total == moved
