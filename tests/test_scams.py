import pytest

from ledgerlens.plans import scams as q
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, spark_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,sql", [
    (q.scam_addresses, q.SCAM_ADDRESSES_SQL),
    (q.scam_address_owners, q.SCAM_ADDRESS_OWNERS_SQL),
    (q.scam_address_totals, q.SCAM_ADDRESS_TOTALS_SQL),
    (q.scam_totals, q.SCAM_TOTALS_SQL),
    (q.top_scams, q.TOP_SCAMS_SQL),
    (q.restrict_scams, q.RESTRICT_SCAMS_SQL),
    (q.scam_payments, q.SCAM_PAYMENTS_SQL),
    (q.scam_monthly_revenue, q.SCAM_MONTHLY_REVENUE_SQL),
    (q.scam_cumulative_revenue, q.SCAM_CUMULATIVE_REVENUE_SQL),
    (q.offline_last_activity, q.OFFLINE_LAST_ACTIVITY_SQL),
    (q.scam_shutdown_overlap, q.SCAM_SHUTDOWN_OVERLAP_SQL),
    (q.scam_category_revenue, q.SCAM_CATEGORY_REVENUE_SQL),
    (q.scam_category_monthly_revenue, q.SCAM_CATEGORY_MONTHLY_REVENUE_SQL),
    (q.scam_shutdown_correlation, q.SCAM_SHUTDOWN_CORRELATION_SQL),
])
def test_scam_queries_match_sql(spark, scale, query, sql):
    assert_matches_sql(query(spark, data_dir(scale)), sql, data_dir(scale))


def test_cumulative_ends_at_monthly_sum(spark):
    d = data_dir("sf0.01")
    monthly = spark_rows(q.scam_monthly_revenue(spark, d))
    cumulative = spark_rows(q.scam_cumulative_revenue(spark, d))
    sums, last = {}, {}
    for scam, _, total in monthly:
        sums[scam] = sums.get(scam, 0) + total
    for scam, month, value in sorted(cumulative, key=lambda r: (r[0], r[1])):
        assert value >= last.get(scam, 0)
        last[scam] = value
    assert last == sums
