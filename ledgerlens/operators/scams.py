"""Scam revenue: attributing payments to scams listed in a registry.

A registry lists, per scam, the addresses it collects on. The same address can
be listed by several scams and the same pair can repeat (the registry is keyed
by address, and every entry repeats its scam's full list). Each address is
therefore given to exactly one owner - the largest scam id listing it - before
any payment is attributed; joining raw pairs would count a payment twice.

The registry is small and does not grow with the ledger, so the listed
addresses are broadcast (after a size check) and the transaction table is never
shuffled to attribute payments: one scan reduces the matching payments to
(address, month) sums, and all owner logic runs on those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import utc_day, utc_month, wei_sum
from ledgerlens.operators.common import bounded_broadcast
from ledgerlens.operators.prices import WEI_PER_ETHER, latest_prices
from ledgerlens.operators.topk import top_k
from ledgerlens.session import checkpoint_root, saved
from ledgerlens.tables import WEI

OFFLINE = "Offline"


def _ids_frame(registry: DataFrame, ids) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias("id")).distinct()
    spark = registry.sparkSession
    return spark.createDataFrame([(int(i),) for i in ids], "id long")


def scam_addresses(registry: DataFrame, status: str | None = None) -> DataFrame:
    """Distinct (scam_id, address) pairs, optionally for one exact status.

    Addresses are trimmed of surrounding white space but keep their case; empty
    ones are dropped. The status must match exactly, case and spaces included.
    """
    rows = registry if status is None else registry.where(F.col("status") == F.lit(status))
    address = F.regexp_replace(F.col("raw"), r"^\s+|\s+$", "")
    return (rows.select(F.col("id").alias("scam_id"), F.explode("addresses").alias("raw"))
            .select("scam_id", address.alias("address"))
            .where(F.col("address").isNotNull() & (F.col("address") != "")
                   & F.col("scam_id").isNotNull())
            .distinct())


def scam_address_owners(pairs: DataFrame) -> DataFrame:
    """One owner per listed address: the largest scam id listing it."""
    return pairs.groupBy("address").agg(F.max("scam_id").alias("scam_id"))


def owners_of(registry: DataFrame, status: str | None = None) -> DataFrame:
    """Owner table straight from registry rows (pairs, then one owner each)."""
    return scam_address_owners(scam_addresses(registry, status))


def owner_bound(registry: DataFrame) -> int:
    """Rows in the owner table of the whole registry: a bound for any subset.

    Counting touches only the registry, never the ledger.
    """
    return owners_of(registry).count()


def scam_payments(tx: DataFrame, owners: DataFrame, owners_rows: int | None = None) -> DataFrame:
    """Every positive payment to an owned address, tagged with its owner.

    Repeated transaction rows give repeated payments. ``month`` is the first
    day of the UTC month, NULL when the block time is unknown. ``owners_rows``
    is a proven bound on the owner table (see :func:`owner_bound`).
    """
    small = bounded_broadcast(owners.select("address", "scam_id"), known_rows=owners_rows)
    paid = tx.where(F.col("value") > 0).join(small, tx["to_address"] == small["address"], "inner")
    return paid.select("scam_id", "address",
                       utc_month("block_timestamp").alias("month"), "value")


def address_month_payments(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """Positive payments to any listed address, summed per address and UTC month.

    This is the only step that reads the ledger: one scan, a broadcast join
    against the listed addresses and an aggregation to (address, month) rows,
    whose shuffle every scam query then shares. ``month`` is NULL for payments
    without a block time; ``payments`` counts the rows.
    """
    listed = bounded_broadcast(owners_of(registry).select("address"),
                               known_rows=owner_bound(registry))
    paid = tx.where(F.col("value") > 0).join(listed, tx["to_address"] == listed["address"], "inner")
    return (paid.groupBy("address", utc_month("block_timestamp").alias("month"))
            .agg(wei_sum("value").alias("total_value"), F.count(F.lit(1)).alias("payments")))


def _owned(paid: DataFrame, owners: DataFrame, owners_rows: int) -> DataFrame:
    small = bounded_broadcast(owners.select("address", "scam_id"), known_rows=owners_rows)
    return paid.join(small, "address", "inner")


def shared_payments(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """:func:`address_month_payments`, written once to the checkpoint folder.

    For queries that use the payments several times (the top scams, then
    their months): the ledger is scanned once and the small aggregate is read
    back from shared storage, which also cuts the lineage.
    """
    checkpoint_root(tx.sparkSession)
    return address_month_payments(tx, registry).checkpoint(eager=True)


def scam_address_totals(tx: DataFrame, registry: DataFrame, paid: DataFrame | None = None) -> DataFrame:
    """Positive Wei received by every owned address; 0 when it received nothing."""
    paid = address_month_payments(tx, registry) if paid is None else paid
    received = paid.groupBy("address").agg(F.sum("total_value").alias("total_value"))
    return (owners_of(registry).join(received, "address", "left")
            .select("scam_id", "address",
                    F.coalesce("total_value", F.lit(0).cast("decimal(38,0)")).alias("total_value")))


def scam_totals(tx: DataFrame, registry: DataFrame, paid: DataFrame | None = None) -> DataFrame:
    """Total received per scam over the addresses it owns, zeros kept."""
    return (scam_address_totals(tx, registry, paid)
            .groupBy("scam_id").agg(F.sum("total_value").alias("total_value")))


def top_scams(tx: DataFrame, registry: DataFrame, k: int = 10,
              paid: DataFrame | None = None) -> DataFrame:
    """The k scam ids with the largest revenue."""
    return top_k(scam_totals(tx, registry, paid), "total_value", ["scam_id"], k)


def restrict_scams(registry: DataFrame, ids, ids_rows: int | None = None) -> DataFrame:
    """Registry rows whose scam id is in ``ids`` (a list or a one-column frame).

    ``ids_rows`` bounds the size of a frame of ids, such as ``k`` for the ids of
    a top-k ranking; without it the frame is counted before it is broadcast.
    """
    if not isinstance(ids, DataFrame):
        ids_rows = len(ids)
    chosen = bounded_broadcast(_ids_frame(registry, ids), known_rows=ids_rows)
    return registry.join(chosen, "id", "left_semi")


def scam_monthly_revenue(tx: DataFrame, registry: DataFrame, ids=None, k: int = 10,
                         ids_rows: int | None = None, paid: DataFrame | None = None) -> DataFrame:
    """Revenue per chosen scam and UTC month; months without payments have no row.

    The registry is restricted to the chosen ids *before* owners are assigned,
    so an address shared with a larger, unchosen scam still counts here. By
    default the chosen ids are the top k scams, taken as a frame (no collect).
    """
    if ids is None:
        paid = shared_payments(tx, registry) if paid is None else paid
        ids, ids_rows = top_scams(tx, registry, k, paid).select("scam_id"), k
    owners = owners_of(restrict_scams(registry, ids, ids_rows))
    paid = address_month_payments(tx, registry) if paid is None else paid
    paid = paid.where(F.col("month").isNotNull())
    return (_owned(paid, owners, owner_bound(registry))
            .groupBy("scam_id", "month").agg(F.sum("total_value").alias("total_value")))


def scam_cumulative_revenue(monthly: DataFrame) -> DataFrame:
    """Running total of monthly revenue per scam, in month order.

    One window partition per scam holds at most one row per month of history,
    so the partitions stay small however large the ledger grows.
    """
    w = (Window.partitionBy("scam_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("scam_id", "month",
                          F.sum("total_value").over(w).alias("cumulative_value"))


def offline_last_activity(tx: DataFrame, registry: DataFrame, status: str = OFFLINE,
                          paid: DataFrame | None = None) -> DataFrame:
    """Per address of an offline scam: total received and month of the last payment."""
    owners = owners_of(registry, status)
    paid = address_month_payments(tx, registry) if paid is None else paid
    paid = paid.where(F.col("month").isNotNull())
    return (_owned(paid, owners, owner_bound(registry))
            .groupBy("scam_id", "address")
            .agg(F.sum("total_value").alias("total_value"), F.max("month").alias("last_month")))


def scam_shutdown_overlap(tx: DataFrame, registry: DataFrame, focus_id: int | None = None,
                          month_of_year: int | None = 12) -> DataFrame:
    """Offline scams whose last payment month is one in which the focus scam earned.

    The focus scam defaults to the top earner. Its earning months come from its
    own monthly revenue; a candidate's ``offline_month`` is its earliest last
    payment month among those (in ``month_of_year`` when set).
    """
    paid = shared_payments(tx, registry)
    focus = (top_scams(tx, registry, 1, paid).select("scam_id") if focus_id is None
             else [focus_id])
    earning = (scam_monthly_revenue(tx, registry, ids=focus, ids_rows=1, paid=paid)
               .select(F.col("month").alias("last_month")).distinct())
    candidates = offline_last_activity(tx, registry, paid=paid).join(
        F.broadcast(earning), "last_month", "left_semi")
    if month_of_year is not None:
        candidates = candidates.where(F.month("last_month") == F.lit(month_of_year))
    return candidates.groupBy("scam_id").agg(F.min("last_month").alias("offline_month"))


def scam_categories(registry: DataFrame) -> DataFrame:
    """One category per scam id: that of its row with the smallest entry address."""
    return registry.groupBy(F.col("id").alias("scam_id")).agg(
        F.min_by("category", "entry_address").alias("category"))


def scam_category_revenue(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """Scams and total revenue per category."""
    return (scam_totals(tx, registry).join(scam_categories(registry), "scam_id", "inner")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("scams"), F.sum("total_value").alias("total_value")))


def scam_category_monthly_revenue(tx: DataFrame, registry: DataFrame) -> DataFrame:
    """Revenue and payment count per category and UTC month."""
    categories = bounded_broadcast(scam_categories(registry))
    paid = address_month_payments(tx, registry).where(F.col("month").isNotNull())
    return (_owned(paid, owners_of(registry), owner_bound(registry))
            .join(categories, "scam_id", "inner")
            .groupBy("category", "month")
            .agg(F.sum("total_value").alias("total_value"),
                 F.sum("payments").alias("payments")))


def scam_shutdown_correlation(tx: DataFrame, registry: DataFrame,
                              statuses: tuple[str, ...] = ("offline", "inactive")) -> DataFrame:
    """Per category: do months in which scams close go with a change in revenue?

    A shut-down scam closes in the month of its last payment. Closures of each month are
    correlated with the change of the category's revenue to the next month, over all months
    from the category's first payment up to its last. ``correlation`` is NULL where either
    never varies. Everything after the first step works on sums per scam and month.
    """
    monthly = _owned(address_month_payments(tx, registry).where(F.col("month").isNotNull()),
                     owners_of(registry), owner_bound(registry))
    monthly = saved(monthly.groupBy("scam_id", "month").agg(F.sum("total_value").alias("revenue"))
                    .join(scam_categories(registry), "scam_id"), "scam-months")
    status = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
    shut = registry.where(status.isin(*statuses)).select(F.col("id").alias("scam_id"))
    closures = (monthly.join(shut, "scam_id", "left_semi")
                .groupBy("scam_id", "category").agg(F.max("month").alias("month"))
                .groupBy("category", "month").agg(F.count(F.lit(1)).alias("closures")))
    calendar = monthly.groupBy("category").agg(F.explode(F.sequence(
        F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    revenue = monthly.groupBy("category", "month").agg(F.sum("revenue").alias("revenue"))
    following = F.lead("revenue").over(Window.partitionBy("category").orderBy("month"))
    months = (calendar.join(revenue, ["category", "month"], "left").join(closures, ["category", "month"], "left")
              .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(38,0)")))
              .select("category", F.coalesce("closures", F.lit(0)).alias("x"),
                      (following - F.col("revenue")).cast("double").alias("y")))
    # The last month has no next one: its x and y don't count.
    x = F.when(F.col("y").isNotNull(), F.col("x"))
    varies = (F.min(x) < F.max(x)) & (F.min("y") < F.max("y"))
    return months.groupBy("category").agg(
        F.count("y").cast("int").alias("months"), F.coalesce(F.sum(x), F.lit(0)).alias("closures"),
        F.when(varies, F.corr(x.cast("double"), F.col("y"))).alias("correlation"))


def shut_scams(registry: DataFrame, ended: tuple[str, ...]) -> DataFrame:
    """Per scam id: whether any of its rows has one of the statuses ``ended``."""
    status = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
    return registry.groupBy(F.col("id").alias("scam_id")).agg(F.max(status.isin(*ended)).alias("shut"))


def scam_survival(tx: DataFrame, registry: DataFrame,
                  ended: tuple[str, ...] = ("offline", "inactive")) -> DataFrame:
    """Per category: the share of scams that still earn after so many days.

    A scam's lifetime runs from its first payment to its last. Scams that are still active
    count as at risk for as long as they are known to have earned, but never as ended
    (Kaplan and Meier, "Nonparametric estimation from incomplete observations", 1958).
    """
    listed = bounded_broadcast(owners_of(registry), known_rows=owner_bound(registry))
    paid = (tx.where((F.col("value") > 0) & F.col("block_timestamp").isNotNull())
            .join(listed, tx["to_address"] == listed["address"]))
    lives = paid.groupBy("scam_id").agg(
        F.datediff(utc_day(F.max("block_timestamp")), utc_day(F.min("block_timestamp"))).alias("days"))
    shut = shut_scams(registry, ended)
    counts = (lives.join(scam_categories(registry), "scam_id").join(shut, "scam_id").groupBy("category", "days")
              .agg(F.count(F.lit(1)).alias("scams"), F.count_if("shut").alias("ended")))
    longer = Window.partitionBy("category").orderBy(F.desc("days"))
    so_far = Window.partitionBy("category").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("at_risk", F.sum("scams").over(longer)).where("ended > 0")
            .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))
            .select("category", "days", "at_risk", "ended", "survival"))


def scam_report(tx: DataFrame, registry: DataFrame, prices: DataFrame,
                closed: tuple[str, ...] = ("offline", "inactive")) -> DataFrame:
    """Per known scam: its victims, its income in Wei and dollars, when it earned, if it is closed.

    Scams that were never paid have a row of zeros. A victim is a paying address; repeat
    victims have paid another scam too. Dollars follow the latest price up to each payment's
    day; payments without a time or price add none. One scan of the ledger gives sums per
    scam, victim and day, on which everything else works.
    """
    listed = bounded_broadcast(owners_of(registry), known_rows=owner_bound(registry))
    ts = F.col("block_timestamp")
    paid = saved(tx.where(F.col("value") > 0).join(listed, tx["to_address"] == listed["address"])
                 .groupBy("scam_id", "from_address", utc_day(ts).alias("day"))
                 .agg(F.count(F.lit(1)).alias("payments"), wei_sum("value").alias("total_value"),
                      F.min(ts).alias("first_payment"), F.max(ts).alias("last_payment")), "scam-victims")
    days = latest_prices(prices, paid.where(F.col("day").isNotNull()).select("day").distinct())
    usd = F.col("total_value").cast("double") / WEI_PER_ETHER * F.col("price").cast("double")
    victims = (paid.join(days, "day", "left").groupBy("scam_id", "from_address")
               .agg(F.sum("payments").alias("payments"), F.sum("total_value").alias("total_value"),
                    F.min("first_payment").alias("first_payment"), F.max("last_payment").alias("last_payment"),
                    F.sum(usd).alias("loss_usd"))
               .withColumn("repeats", F.count(F.lit(1)).over(Window.partitionBy("from_address")) > 1))
    sums = victims.groupBy("scam_id").agg(
        F.count("from_address").alias("victims"), F.count_if("repeats").alias("repeat_victims"),
        F.sum("payments").alias("payments"), F.sum("total_value").cast(WEI).alias("total_value"),
        F.min("first_payment").alias("first_payment"), F.max("last_payment").alias("last_payment"),
        F.sum("loss_usd").alias("loss_usd"))
    known = scam_categories(registry).join(shut_scams(registry, closed), "scam_id")

    def or_none(c: str) -> Column:
        return F.coalesce(c, F.lit(0).cast(sums.schema[c].dataType)).alias(c)
    return known.join(sums, "scam_id", "left").select(
        "scam_id", "category", F.coalesce("shut", F.lit(False)).alias("closed"), or_none("victims"),
        or_none("repeat_victims"), or_none("payments"), or_none("total_value"), "first_payment", "last_payment",
        or_none("loss_usd"))
