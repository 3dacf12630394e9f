"""Data profiling and demand analytics of raw daily sales.

These read the raw table or the unfiltered monthly roll-up (``monthly_raw``),
not the cleaned one: they describe the data as delivered. Each returns the
table behind a report or chart. Wide per-column profiles are computed in one
aggregation pass and unpivoted afterwards, so a profile costs one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import config as C
from shelfcast.functions.dates import calendar_month, calendar_year, parse_sale_date
from shelfcast.functions.numeric import clip, parse_decimal
from shelfcast.operators.histogram import exact_quantiles, histogram
from shelfcast.operators.quantiles import quantile_array
from shelfcast.session import materialize

NUMERIC_SALES_COLS = ("date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day")
TEXT_NUMBER_COLS = ("item_price", "item_cnt_day")


def _as_number(df: DataFrame, c: str):
    return parse_decimal(c) if c in TEXT_NUMBER_COLS else F.col(c).cast("double")


def table_summary(df: DataFrame) -> DataFrame:
    """Per column: name, Spark type name, non-null count, and the table's row count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(F.lit(c).alias("column"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.col("_rows").alias("n_rows"), F.inline(F.array(*entries))).select(
        "column", "data_type", "non_null", "n_rows"
    )


def data_dictionary(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: place, Spark type name, percent of nulls (null for an empty table) and meaning.

    The meaning is the column's comment in the schema's metadata, or else its name.
    """
    shares = df.agg(*[F.avg(F.col(f"`{c}`").isNull().cast("double") * 100).alias(f"_{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_{i}").alias("null_percent"),
                        F.lit(f.metadata.get("comment", f.name)).alias("meaning")) for i, f in enumerate(df.schema)]
    return shares.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries)))


def null_profile(df: DataFrame) -> DataFrame:
    """Percent of missing values per column, highest first (blank text counts as missing)."""
    def missing(c: str):
        col = F.col(f"`{c}`")
        if df.schema[c].dataType.simpleString() == "string":
            return col.isNull() | (F.trim(col) == F.lit(""))
        return col.isNull()

    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(c)).alias(f"_m{i}") for i, c in enumerate(df.columns)],
    )
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("_missing"))
               for i, c in enumerate(df.columns)]
    out = agg.select("_rows", F.inline(F.array(*entries)))
    return out.select(
        "column",
        (F.lit(100.0) * F.col("_missing") / F.col("_rows")).alias("pct_missing"),
    ).orderBy(F.col("pct_missing").desc(), F.col("column"))


def numeric_profile(sales: DataFrame, cols=NUMERIC_SALES_COLS) -> DataFrame:
    """Min, max and missing count of numeric columns after parsing text numbers."""
    aggs = []
    for i, c in enumerate(cols):
        v = _as_number(sales, c)
        aggs += [F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}"), F.count_if(v.isNull()).alias(f"_na{i}")]
    agg = sales.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column"), F.col(f"_min{i}").alias("min"), F.col(f"_max{i}").alias("max"),
                 F.col(f"_na{i}").alias("n_missing"))
        for i, c in enumerate(cols)
    ]
    return agg.select(F.inline(F.array(*entries)))


def price_histogram(sales: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width histogram of every parsable price, no range filter."""
    return histogram(sales, parse_decimal("item_price"), bins)


def capped_price_histogram(sales: DataFrame, q: float = 0.99, bins: int = 100) -> DataFrame:
    """Histogram of prices after capping them at their own interpolated q-quantile."""
    # Written, since the search for the quantile reads its input several times.
    prices = materialize(sales.select(parse_decimal("item_price").alias("p")).where(F.col("p").isNotNull()), "prices")
    cap = quantile_array(prices, "p", [q]).select(F.try_element_at("_q", F.lit(1))).scalar()
    return histogram(prices, F.when(F.col("p") > cap, cap).otherwise(F.col("p")), bins)


def daily_units_histogram(sales: DataFrame, lo: float = -5.0, hi: float = 20.0, bins: int = 80) -> DataFrame:
    """Histogram of parsable daily units clipped to [lo, hi]."""
    return histogram(sales, clip(parse_decimal("item_cnt_day"), lo, hi), bins)


def return_rate(sales: DataFrame) -> DataFrame:
    """Rows with parsable units, how many are returns (units < 0), and their share."""
    u = parse_decimal("item_cnt_day")
    agg = sales.agg(F.count(u).alias("rows_with_units"), F.count_if(u < F.lit(0.0)).alias("returns"))
    return agg.select(
        "rows_with_units", "returns",
        F.try_divide(F.col("returns").cast("double"), F.col("rows_with_units")).alias("return_rate"),
    )


def time_coverage(sales: DataFrame) -> DataFrame:
    """First and last real sale date, first and last month index, number of distinct months."""
    d = parse_sale_date("date")
    return sales.agg(
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.min(C.MONTH).alias("first_block"), F.max(C.MONTH).alias("last_block"),
        F.count_distinct(C.MONTH).alias("n_blocks"),
    )


def rows_per_month(sales: DataFrame) -> DataFrame:
    """Raw rows per non-null month index, dirty and repeated rows included."""
    return sales.where(F.col(C.MONTH).isNotNull()).groupBy(C.MONTH).agg(F.count(F.lit(1)).alias("rows"))


def sale_date_parses(sales: DataFrame) -> DataFrame:
    """Each distinct non-null date text, its parsed date (null if invalid) and its row count."""
    counted = sales.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("date", parse_sale_date("date").alias("sale_date"), "rows")


def monthly_activity(monthly_raw: DataFrame) -> DataFrame:
    """Per month: total clipped units and number of observed pairs."""
    return monthly_raw.groupBy(C.MONTH).agg(
        F.sum("item_cnt_month_clip").alias("units"), F.count(F.lit(1)).alias("pairs")
    )


def zero_share(monthly_raw: DataFrame) -> DataFrame:
    """Observed monthly rows, those with zero clipped demand, and their share."""
    agg = monthly_raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("item_cnt_month_clip") == F.lit(0.0)).alias("zero_rows"),
    )
    return agg.select("rows", "zero_rows",
                      F.try_divide(F.col("zero_rows").cast("double"), F.col("rows")).alias("zero_share"))


def pair_counts(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct pairs in history, in requests, and in both.

    Computed as one full outer join of the two distinct pair sets, each
    de-duplicated with partial aggregation; only three counts leave it.
    """
    hist = (sales.where(F.col(C.MONTH).isNotNull() & F.col(C.SHOP).isNotNull() & F.col(C.ITEM).isNotNull())
            .select(*C.PAIR).distinct().withColumn("_h", F.lit(1)))
    req = (requests.where(F.col(C.SHOP).isNotNull() & F.col(C.ITEM).isNotNull())
           .select(*C.PAIR).distinct().withColumn("_r", F.lit(1)))
    both = hist.join(req, list(C.PAIR), "full_outer")
    return both.agg(
        F.count("_h").alias("history_pairs"),
        F.count("_r").alias("requested_pairs"),
        F.count_if(F.col("_h").isNotNull() & F.col("_r").isNotNull()).alias("requested_with_history"),
    )


def approx_pair_counts(sales: DataFrame, requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct history and requested pairs (fixed memory, one pass)."""
    key = F.struct(F.col(C.SHOP), F.col(C.ITEM))
    hist = sales.where(F.col(C.MONTH).isNotNull() & F.col(C.SHOP).isNotNull() & F.col(C.ITEM).isNotNull()) \
        .agg(F.approx_count_distinct(key, rsd).alias("history_pairs"))
    req = requests.where(F.col(C.SHOP).isNotNull() & F.col(C.ITEM).isNotNull()) \
        .agg(F.approx_count_distinct(key, rsd).alias("requested_pairs"))
    return hist.select("history_pairs", req.select("requested_pairs").scalar().alias("requested_pairs"))


def seasonality_matrix(monthly_raw: DataFrame) -> DataFrame:
    """Year x calendar-month totals and means of clipped demand; empty cells 0.

    Years run from the first to the last present; the cell list is generated
    from that range and left-joined, so missing months appear with zeros.
    """
    cells = monthly_raw.groupBy(
        calendar_year(C.MONTH).alias("year"), calendar_month(C.MONTH).alias("month")
    ).agg(F.sum("item_cnt_month_clip").alias("_s"), F.avg("item_cnt_month_clip").alias("_m"))
    years = cells.agg(F.min("year").alias("_y0"), F.max("year").alias("_y1"))
    grid = years.select(F.explode(F.sequence("_y0", "_y1")).alias("year")).select(
        "year", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("month"))
    return grid.join(cells, ["year", "month"], "left").select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        F.coalesce("_s", F.lit(0.0)).alias("sum_yc"), F.coalesce("_m", F.lit(0.0)).alias("mean_yc"),
    )


def months_with_sales_per_pair(monthly_raw: DataFrame) -> DataFrame:
    """Per observed pair: number of its monthly rows with clipped demand above 0."""
    return monthly_raw.groupBy(*C.PAIR).agg(
        F.count_if(F.col("item_cnt_month_clip") > F.lit(0.0)).alias("k"))


def months_with_sales(monthly_raw: DataFrame, qs=(0.5, 0.75, 0.9, 0.95, 0.99)) -> DataFrame:
    """Interpolated quantiles over observed pairs of their number of selling months."""
    names = tuple(f"q{int(round(q * 100))}" for q in qs)
    # Written, since the search for the quantiles reads its input several times.
    return exact_quantiles(materialize(months_with_sales_per_pair(monthly_raw), "selling_months"), "k", qs, names)


def months_with_sales_histogram(monthly_raw: DataFrame, bins: int = 40) -> DataFrame:
    return histogram(months_with_sales_per_pair(monthly_raw), "k", bins)


def pair_recency(monthly_raw: DataFrame) -> DataFrame:
    """Per observed pair: last month with a sale and months from the last observed month to it.

    A pair that never sold gets ``max_t + 1``; a sale in the last month gives 0.
    """
    max_t = monthly_raw.agg(F.max(C.MONTH)).scalar()
    per_pair = monthly_raw.groupBy(*C.PAIR).agg(
        F.max(F.when(F.col("item_cnt_month_clip") > F.lit(0.0), F.col(C.MONTH))).alias("last_sale"))
    return per_pair.select(
        *C.PAIR, F.col("last_sale").cast("int"),
        F.coalesce(max_t - F.col("last_sale"), max_t + F.lit(1)).cast("int").alias("recency"),
    )


def recency_histogram(monthly_raw: DataFrame, most: int = 24) -> DataFrame:
    """Pairs per number of months since the last sale; the last row also counts longer ones."""
    counts = pair_recency(monthly_raw).groupBy(F.least("recency", F.lit(most)).alias("recency")).agg(F.count("*").alias("n"))
    months = monthly_raw.sparkSession.range(most + 1).select(F.col("id").cast("int").alias("recency"))
    return months.join(counts, "recency", "left").select("recency", F.coalesce("n", F.lit(0)).alias("n"))


def demand_pattern(interval: Column, cv2: Column) -> Column:
    """Class of a pair from its months per selling month and the squared variation of its sales; null for no sales."""
    steady = F.round(cv2, 6) < 0.49
    return (F.when(interval.isNull(), "no_sales")
            .when(F.round(interval, 6) < 1.32, F.when(steady, "smooth").otherwise("erratic"))
            .otherwise(F.when(steady, "intermittent").otherwise("lumpy")))


def demand_class(monthly: DataFrame, pairs: DataFrame, last_month: Column) -> DataFrame:
    """Each pair's demand pattern, from how often it sells and how much its sales vary.

    ``interval`` is the months from the first selling month through ``last_month``
    per selling month; ``cv2`` the squared variation of the selling months' demand.
    """
    sold = monthly.where(F.col(C.TARGET) > 0).groupBy(*C.PAIR).agg(
        F.min(C.MONTH).alias("_first"), F.count("*").alias("_k"),
        F.pow(F.stddev_pop(C.TARGET) / F.avg(C.TARGET), F.lit(2)).alias("cv2"))
    return pairs.select(*C.PAIR).join(sold, list(C.PAIR), "left").withColumn(
        "interval", (last_month - F.col("_first") + 1) / F.col("_k")).select(
        *C.PAIR, "interval", "cv2", demand_pattern(F.col("interval"), F.col("cv2")).alias("demand_class"))


def monthly_quantiles(monthly_raw: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per month: interpolated quantiles of unclipped monthly pair demand."""
    names = tuple(f"q{int(round(q * 100))}" for q in qs)
    # Written, since the search for the quantiles reads its input several times.
    units = materialize(monthly_raw.select(C.MONTH, C.TARGET), "monthly_units")
    return exact_quantiles(units, C.TARGET, qs, names, by=[C.MONTH])


def clipped_demand_histogram(monthly_raw: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(monthly_raw, "item_cnt_month_clip", bins)


def observed_lag_pairs(monthly_raw: DataFrame, zoom: tuple[float, float] = (0.0, 5.0)) -> DataFrame:
    """Joint counts of clipped demand against the pair's previous observed month, zoomed.

    The lag runs over the sparse observed rows, so it skips gaps; a pair's
    first row has no previous value and is dropped. The window's partitions
    are pairs, whose row count is bounded by the number of months.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*C.PAIR).orderBy(C.MONTH)
    lo, hi = zoom
    with_prev = monthly_raw.select(
        F.lag("item_cnt_month_clip", 1).over(w).alias("_prev"), F.col("item_cnt_month_clip").alias("_yc"))
    return with_prev.where(F.col("_prev").isNotNull()).groupBy(
        clip("_prev", lo, hi).alias("prev_clip"), clip("_yc", lo, hi).alias("yc_clip")
    ).agg(F.count(F.lit(1)).alias("n"))


def score_summary(df: DataFrame, cols: tuple[str, ...], by: tuple[str, ...] = ()) -> DataFrame:
    """Min, mean and max of each score column per group, over non-null, non-NaN values.

    The scores are unpivoted to (score, value) rows first, so one aggregation
    covers every column; a (group, score) with no values has no row.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("score"), F.col(c).cast("double").alias("_v")) for c in cols])
    long = df.select(*by, F.inline(entries)).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    return long.groupBy(*by, "score").agg(
        F.min("_v").alias("min"), F.avg("_v").alias("mean"), F.max("_v").alias("max"))
