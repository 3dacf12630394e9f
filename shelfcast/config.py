"""Column names and business constants shared by every job.

The defaults describe the retail workload: a month index ``date_block_num``
(0 is a January), shops and items identified by 64-bit ids, daily unit
counts where negative values are returns, and a monthly target clipped to
[0, 20] units.
"""

from __future__ import annotations

from dataclasses import dataclass

# Key and time column names.
SHOP = "shop_id"
ITEM = "item_id"
MONTH = "date_block_num"
PAIR = (SHOP, ITEM)

# Monthly target and price column names.
TARGET = "item_cnt_month"
PRICE_MEAN = "price_mean"

# Monthly demand is clipped to this range after summing daily units.
CLIP_LO = 0.0
CLIP_HI = 20.0

# Cleaning bounds: 0 <= price < PRICE_MAX and UNITS_MIN < units < UNITS_MAX.
PRICE_MIN = 0.0
PRICE_MAX = 100000.0
UNITS_MIN = -1000.0
UNITS_MAX = 1000.0

# Guard added to denominators of ratio features.
EPS = 1e-6

# Recency of a pair that has never sold, and its cap.
NEVER_SOLD_RECENCY = 99

# Quantile of requested pairs' monthly mean prices used to cap prices.
PRICE_CAP_Q = 0.999

# Lags of monthly demand used as features.
LAGS = (1, 2, 3, 4, 5, 6, 12)

# Demand thresholds of the peak-demand (tail) report.
TAIL_THRESHOLDS = (0.0, 5.0, 10.0, 15.0)

# Replenishment defaults: service level, holding and stockout cost per unit.
SERVICE_LEVEL = 0.95
# Items that earn this share of revenue are held at a higher service level.
PRIORITY_SHARE = 0.8
PRIORITY_SERVICE_LEVEL = 0.99
HOLDING_COST = 1.0
STOCKOUT_COST = 4.0
FILL_RATE_EPS = 1e-9

# Standard normal quantiles by service level; other levels use 0.95's value.
Z_BY_SERVICE_LEVEL = {0.90: 1.2816, 0.95: 1.6449, 0.97: 1.8808, 0.99: 2.3263}
Z_DEFAULT = 1.6449

# Stockout costs per unit over which policy costs are compared.
STOCKOUT_COST_GRID = (0.0, 1.0, 2.0, 4.0, 6.0, 8.0, 10.0, 15.0, 20.0, 30.0, 40.0, 50.0)

# Identifiers that the models treat as categories.
CATEGORICAL = ("shop_id", "item_id", "month", "year")

# The 47 model features, in the order the models consume them.
FEATURE_COLS = (
    "date_block_num", "month", "year", "month_sin", "month_cos", "shop_id", "item_id",
    "global_mean", "global_sum", "global_pairs",
    "item_mean", "item_shops",
    "shop_mean", "shop_items",
    "log_price_last", "item_log_price_mean", "price_gap_item", "price_missing_last",
    "cnt_lag_1", "cnt_lag_2", "cnt_lag_3", "cnt_lag_4", "cnt_lag_5", "cnt_lag_6", "cnt_lag_12",
    "sum_3", "mean_3", "std_3", "max_3", "nz_3",
    "sum_6", "mean_6", "std_6", "max_6", "nz_6",
    "rate_6", "mean_nonzero_6", "interval_6",
    "active_1", "dead_6",
    "recency", "trend_1_3", "trend_1_12", "ratio_1_12",
    "sold_cum_lag1", "log_sales_cum_lag1", "never_sold_before",
)

# Features of the simple benchmark regressor.
BASELINE_FEATURES = ("date_block_num", "month", "year", "shop_id", "item_id", "cnt_lag_1", "cnt_lag_12")


def z_for_service_level(level: float) -> float:
    """Standard normal quantile for a service level, 1.6449 when not tabulated."""
    for known, z in Z_BY_SERVICE_LEVEL.items():
        if abs(known - level) < 1e-9:
            return z
    return Z_DEFAULT


@dataclass(frozen=True)
class BoostingParams:
    """Settings of one boosted-tree stage.

    The search for the best round ends when the validation month has seen
    ``patience`` rounds without a gain; ``max_rounds`` only bounds a search that
    keeps improving. Every round costs a few short passes over the training rows,
    about one for each level of its tree, so trees are shallow. A smaller
    ``step_size`` fits more finely and needs more rounds.
    """

    max_rounds: int = 6000
    step_size: float = 0.15
    max_depth: int = 3
    max_bins: int = 64
    min_instances_per_node: int = 20
    subsampling_rate: float = 1.0
    feature_subset: str = "0.8"
    patience: int = 200
    seed: int = 42


OCCURRENCE_PARAMS = BoostingParams()
MAGNITUDE_PARAMS = BoostingParams()
BASELINE_PARAMS = BoostingParams()

# The backtest trains a model for each origin, so its searches are shorter.
BACKTEST_PARAMS = BoostingParams(step_size=0.3, patience=25)

# Months forecast by the backtest, each by a model that knows only the months before it.
BACKTEST_ORIGINS = (28, 29, 30, 31, 32, 33)
