"""The dense monthly panel: every requested (shop, item) pair for every month.

Design for scale. The panel has pairs x months rows, far more than the
requests and usually more than the observed monthly rows. It is never
shuffled. All joins happen at pair level, one row per pair: the pair's
observed months and its item's and shop's context arrive as small maps keyed
by month (bounded by the history length), the rows are then exploded to one
per month in place, and the series window runs on the partitioning of the
last pair-level join. The only panel-sized work is narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.operators.context import by_month_map, global_context, group_context, item_context, shop_context
from shelfcast.operators.quantiles import quantile_array
from shelfcast.session import materialize, shuffle_partitions

ITEM_STATS = ("item_mean", "item_shops", "item_price_mean")
SHOP_STATS = ("shop_mean", "shop_items")
GLOBAL_STATS = ("global_mean", "global_sum", "global_pairs")
CONTEXT_STATS = GLOBAL_STATS + ITEM_STATS + SHOP_STATS


def request_pair_counts(requests: DataFrame) -> DataFrame:
    """Distinct requested pairs with both ids present, and how many requests name each."""
    return (
        requests.where(F.col(C.SHOP).isNotNull() & F.col(C.ITEM).isNotNull())
        .groupBy(*C.PAIR)
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


def requested_pairs(requests: DataFrame) -> DataFrame:
    """The series to forecast: distinct (shop_id, item_id) of requests, both non-null."""
    return (
        requests.where(F.col(C.SHOP).isNotNull() & F.col(C.ITEM).isNotNull())
        .select(*C.PAIR)
        .distinct()
    )


def test_block_of(monthly: DataFrame) -> Column:
    """The forecast month (last labelled month + 1), as a scalar subquery column."""
    return monthly.agg((F.max(C.MONTH) + F.lit(1)).cast("int")).scalar()


def _month_bound(monthly: DataFrame, test_block: int | Column | None) -> Column:
    if test_block is None:
        return test_block_of(monthly)
    if isinstance(test_block, Column):
        return test_block
    return F.lit(int(test_block))


def dense_grid(pairs: DataFrame, test_block: int | Column) -> DataFrame:
    """Every pair for every month 0..test_block, months before its first sale included."""
    tb = test_block if isinstance(test_block, Column) else F.lit(int(test_block))
    return pairs.select(*C.PAIR, F.explode(F.sequence(F.lit(0), tb)).alias(C.MONTH))


def price_values(monthly: DataFrame, pairs: DataFrame) -> DataFrame:
    """Non-null monthly mean prices of requested pairs (the panel's observed prices)."""
    return (
        monthly.join(pairs.select(*C.PAIR), list(C.PAIR), "left_semi")
        .where(F.col(C.PRICE_MEAN).isNotNull())
        .select(C.PRICE_MEAN)
    )


def price_cap(monthly: DataFrame, pairs: DataFrame, q: float = C.PRICE_CAP_Q) -> DataFrame:
    """One row ``cap``: the interpolated q-quantile of the panel's observed prices, 0 if none.

    Mean prices are continuous, so the quantile is found by selection
    (``quantile_array``), which never holds all distinct prices in
    one task. ``approx_price_cap`` is the one-pass sketch alternative.
    """
    vals = price_values(monthly, pairs)
    qa = quantile_array(vals, C.PRICE_MEAN, [q])
    return qa.select(F.coalesce(F.try_element_at("_q", F.lit(1)), F.lit(0.0)).alias("cap"))


def approx_price_cap(monthly: DataFrame, pairs: DataFrame, q: float = C.PRICE_CAP_Q,
                     accuracy: int = 100000) -> DataFrame:
    """Like ``price_cap`` from a fixed-size quantile sketch; rank error at most n / accuracy."""
    vals = price_values(monthly, pairs)
    return vals.agg(
        F.coalesce(F.percentile_approx(C.PRICE_MEAN, F.lit(q), F.lit(accuracy)), F.lit(0.0))
        .cast("double").alias("cap")
    )


def _pair_rows(monthly: DataFrame, pairs: DataFrame, with_context: bool) -> DataFrame:
    """One row per requested pair carrying month -> value maps of its history and context."""
    hist = by_month_map(
        monthly.select(C.MONTH, C.SHOP, C.ITEM, C.TARGET, C.PRICE_MEAN),
        list(C.PAIR), [C.TARGET, C.PRICE_MEAN], "_hist",
    )
    base = pairs.select(*C.PAIR)
    if with_context:
        # Written first, so that Spark knows their sizes when it picks the joins.
        item_maps = materialize(
            by_month_map(item_context(monthly), [C.ITEM], list(ITEM_STATS), "_item"), "item_context")
        shop_maps = materialize(
            by_month_map(shop_context(monthly), [C.SHOP], list(SHOP_STATS), "_shop"), "shop_context")
        base = base.join(item_maps, C.ITEM, "left").join(shop_maps, C.SHOP, "left")
    # Key the pair rows by the full pair, so that the series window runs on
    # pair partitions even when a shop or item holds many pairs. The count is
    # the session's shuffle partition count, not one derived from pair-level
    # bytes: each pair row becomes one row per month below.
    base = base.repartition(shuffle_partitions(pairs.sparkSession), *C.PAIR)
    return base.join(hist, list(C.PAIR), "left")


def build_panel(monthly: DataFrame, pairs: DataFrame, test_block: int | Column | None = None,
                with_context: bool = False) -> DataFrame:
    """The zero-filled panel of requested pairs for months 0..test_block.

    Columns: ``shop_id, item_id, date_block_num, item_cnt_month, price_mean``
    (demand 0 and price null where the pair has no row that month), and with
    ``with_context`` the eight previous-month statistics, 0 where absent.
    ``test_block`` defaults to the month after the last month of ``monthly``.
    """
    tb = _month_bound(monthly, test_block)
    rows = _pair_rows(monthly, pairs, with_context)
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), tb)).alias(C.MONTH))
    t = F.col(C.MONTH)
    obs = F.try_element_at(F.col("_hist"), t)
    cols = [
        C.SHOP, C.ITEM, t.cast("int").alias(C.MONTH),
        F.coalesce(obs[C.TARGET], F.lit(0.0)).alias(C.TARGET),
        obs[C.PRICE_MEAN].alias(C.PRICE_MEAN),
    ]
    if with_context:
        gmap = by_month_map(global_context(monthly), [], list(GLOBAL_STATS), "_global").scalar()
        g = F.try_element_at(gmap, t)
        it = F.try_element_at(F.col("_item"), t)
        sh = F.try_element_at(F.col("_shop"), t)
        cols += [F.coalesce(g[c].cast("double"), F.lit(0.0)).alias(c) for c in GLOBAL_STATS]
        cols += [F.coalesce(it[c].cast("double"), F.lit(0.0)).alias(c) for c in ITEM_STATS]
        cols += [F.coalesce(sh[c].cast("double"), F.lit(0.0)).alias(c) for c in SHOP_STATS]
    return rows.select(*cols)


def group_context_panel(monthly: DataFrame, pairs: DataFrame, categories: DataFrame, cities: DataFrame,
                        test_block: int | Column | None = None) -> DataFrame:
    """Every pair and month with last month's demand of the item's category and of the shop's city.

    ``categories`` gives items a ``category_id`` and ``cities`` shops a ``city``,
    each id once. A statistic is 0 without rows and where the group is unknown.
    Like the panel itself, this joins only at pair level.
    """
    rows = pairs.select(*C.PAIR)
    for id_col, groups, group_col, name in ((C.ITEM, categories, "category_id", "category"), (C.SHOP, cities, "city", "city")):
        by_group = by_month_map(group_context(monthly, id_col, groups, group_col, name), [group_col],
                                [f"{name}_mean", f"{name}_pairs"], f"_{name}")
        # Written first, so that Spark knows their sizes when it picks the joins.
        by_id = materialize(groups.join(by_group, group_col).select(id_col, f"_{name}"), f"{name}_context")
        rows = rows.join(by_id, id_col, "left")
    rows = rows.repartition(shuffle_partitions(pairs.sparkSession), *C.PAIR).select(
        "*", F.explode(F.sequence(F.lit(0), _month_bound(monthly, test_block))).alias(C.MONTH))
    stats = []
    for name in ("category", "city"):
        of_month = F.try_element_at(f"_{name}", F.col(C.MONTH))
        stats += [F.coalesce(of_month[f"{name}_mean"], F.lit(0.0)).alias(f"{name}_mean"),
                  F.coalesce(of_month[f"{name}_pairs"], F.lit(0)).cast("long").alias(f"{name}_pairs")]
    return rows.select(*C.PAIR, F.col(C.MONTH).cast("int"), *stats)


def demand_at(monthly: DataFrame, pairs: DataFrame, months: list[int]) -> DataFrame:
    """Every pair in the given months: demand ``y`` and that of the month before, ``lag1``; 0 without sales.

    Only the demand of these months joins the pairs, not the whole history.
    """
    needed = monthly.where(F.col(C.MONTH).isin(sorted({m - back for m in months for back in (0, 1)})))
    seen = by_month_map(needed, list(C.PAIR), [C.TARGET], "_seen")
    rows = pairs.select(*C.PAIR).join(seen, list(C.PAIR), "left").select(
        "*", F.explode(F.array(*[F.lit(m) for m in months])).alias(C.MONTH))
    demand = lambda month: F.coalesce(F.try_element_at("_seen", month)[C.TARGET], F.lit(0.0))
    return rows.select(*C.PAIR, C.MONTH, demand(F.col(C.MONTH)).alias("y"), demand(F.col(C.MONTH) - 1).alias("lag1"))


def temporal_split(panel: DataFrame, max_block: int | Column) -> Column:
    """Split label per panel row: train before ``max_block``, valid at it, test after."""
    mb = max_block if isinstance(max_block, Column) else F.lit(int(max_block))
    t = F.col(C.MONTH)
    return F.when(t < mb, F.lit("train")).when(t == mb, F.lit("valid")).otherwise(F.lit("test"))
