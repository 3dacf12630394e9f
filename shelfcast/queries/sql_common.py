"""SQL building blocks (DuckDB dialect) for the statements that state what each job returns.

Each block is a common table expression over the raw tables registered as
views of their names.
"""

# Trimmed decimal text to double; anything else (NaN, empty, junk) to null.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_decimal_sql(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '{DECIMAL_PATTERN}') "
            f"THEN CAST(trim({col}) AS DOUBLE) END)")


# Sale date text d.M.yyyy to a date; impossible dates and other shapes to null.
SALE_DATE_SQL = (
    "(CASE WHEN regexp_full_match(date, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}') "
    "THEN try_strptime(date, '%d.%m.%Y')::DATE END)"
)

TYPED_SALES = f"""typed AS (
  SELECT date, date_block_num, shop_id, item_id, loaded_at,
         {parse_decimal_sql('item_price')} AS item_price,
         {parse_decimal_sql('item_cnt_day')} AS item_cnt_day
  FROM daily_sales)"""

CLEAN_SALES = f"""{TYPED_SALES},
clean AS (
  SELECT * FROM typed
  WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
    AND item_price IS NOT NULL AND item_cnt_day IS NOT NULL
    AND item_price >= 0 AND item_price < 100000
    AND item_cnt_day > -1000 AND item_cnt_day < 1000)"""

MONTHLY = f"""{CLEAN_SALES},
monthly AS (
  SELECT date_block_num, shop_id, item_id,
         CASE WHEN sum(item_cnt_day) < 0 THEN 0.0 WHEN sum(item_cnt_day) > 20 THEN 20.0
              ELSE sum(item_cnt_day) END::DOUBLE AS item_cnt_month,
         avg(item_price)::DOUBLE AS price_mean,
         count(*) AS n_rows
  FROM clean GROUP BY 1, 2, 3)"""

PAIRS = """pairs AS (
  SELECT DISTINCT shop_id, item_id FROM forecast_requests
  WHERE shop_id IS NOT NULL AND item_id IS NOT NULL)"""

PANEL = f"""{MONTHLY},
{PAIRS},
horizon AS (SELECT max(date_block_num) AS max_block, max(date_block_num) + 1 AS test_block FROM monthly),
panel AS (
  SELECT p.shop_id, p.item_id, g.m AS date_block_num,
         coalesce(mo.item_cnt_month, 0.0) AS item_cnt_month, mo.price_mean
  FROM pairs p
  CROSS JOIN (SELECT unnest(range(0, (SELECT test_block FROM horizon) + 1))::INT AS m) g
  LEFT JOIN monthly mo
    ON mo.shop_id = p.shop_id AND mo.item_id = p.item_id AND mo.date_block_num = g.m)"""

RAW_MONTHLY = f"""{TYPED_SALES},
raw_monthly AS (
  SELECT date_block_num, shop_id, item_id,
         sum(coalesce(item_cnt_day, 0.0))::DOUBLE AS y,
         CASE WHEN sum(coalesce(item_cnt_day, 0.0)) < 0 THEN 0.0
              WHEN sum(coalesce(item_cnt_day, 0.0)) > 20 THEN 20.0
              ELSE sum(coalesce(item_cnt_day, 0.0)) END::DOUBLE AS yc,
         avg(item_price)::DOUBLE AS price_mean
  FROM typed
  WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY 1, 2, 3)"""

# NaN is compared as text: statistics of a Parquet file may hide it from isnan().
LATEST_FORECASTS = """latest_n AS (
  SELECT model_n AS model, date_block_num, shop_id, item_id, forecast_id, p_sale, units_if_sale,
         CASE WHEN yhat::VARCHAR <> 'nan' THEN yhat END AS yhat, created_at
  FROM (
    SELECT *, lower(trim(model)) AS model_n,
           row_number() OVER (PARTITION BY lower(trim(model)), date_block_num, shop_id, item_id
                              ORDER BY created_at DESC, forecast_id DESC) AS rn
    FROM model_forecasts) f
  WHERE rn = 1)"""

# The same for the month after the history: its sales as monthly_34, its forecasts as latest_34.
CLOSED_MONTH = MONTHLY.replace("daily_sales", "month_34_sales").replace("typed", "typed_34").replace(
    "clean", "clean_34").replace("monthly AS", "monthly_34 AS")
LATEST_CLOSED = LATEST_FORECASTS.replace("FROM model_forecasts", "FROM month_34_forecasts").replace("latest_n", "latest_34")

SCORED = f"""{MONTHLY},
{LATEST_FORECASTS},
scored AS (
  SELECT l.model, l.date_block_num, l.shop_id, l.item_id, l.yhat,
         coalesce(m.item_cnt_month, 0.0) AS y,
         coalesce(p.item_cnt_month, 0.0) AS lag1
  FROM latest_n l
  LEFT JOIN monthly m ON m.date_block_num = l.date_block_num AND m.shop_id = l.shop_id AND m.item_id = l.item_id
  LEFT JOIN monthly p ON p.date_block_num = l.date_block_num - 1 AND p.shop_id = l.shop_id AND p.item_id = l.item_id
  WHERE l.yhat IS NOT NULL)"""


# Category of each item and city of each shop, where known.
ITEM_AND_SHOP_GROUPS = """categories AS (
  SELECT item_id, min(category_id) AS category_id FROM item_categories WHERE category_id IS NOT NULL GROUP BY 1),
cities AS (SELECT shop_id, min(lower(trim(city))) AS city FROM shop_cities WHERE trim(city) <> '' GROUP BY 1)"""


def histogram_sql(values_cte: str, bins: int, by: tuple[str, ...] = ()) -> str:
    """Equal-width histogram over ``vals(v, *by)`` with every bin listed."""
    g = ", ".join(by)
    gsel = (g + ", ") if by else ""
    join_on = " AND ".join([f"r.{c} = vals.{c}" for c in by]) or "TRUE"
    join_on2 = " AND ".join([f"c.{c} = b.{c}" for c in by] + ["c.bin = b.bin"])
    rsel = ", ".join([f"r.{c}" for c in by])
    rsel = (rsel + ", ") if by else ""
    return f"""{values_cte},
rng0 AS (SELECT {gsel}min(v) AS mn, max(v) AS mx FROM vals WHERE v IS NOT NULL {('GROUP BY ' + g) if by else ''}),
rng AS (SELECT {gsel}CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
               CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM rng0),
raw AS (
  SELECT {rsel}v, r.lo, r.hi,
         least(greatest(floor((v - r.lo) * ({bins}.0 / (r.hi - r.lo)))::INT, 0), {bins - 1}) AS b
  FROM vals JOIN rng r ON {join_on} WHERE v IS NOT NULL),
fixed AS (
  SELECT {rsel.replace('r.', '')}CASE
      WHEN v < (CASE WHEN b >= {bins} THEN hi ELSE b * ((hi - lo) / {bins}.0) + lo END) THEN b - 1
      WHEN v >= (CASE WHEN b + 1 >= {bins} THEN hi ELSE (b + 1) * ((hi - lo) / {bins}.0) + lo END)
           AND b < {bins - 1} THEN b + 1
      ELSE b END AS bin
  FROM raw),
c AS (SELECT {gsel}bin, count(*) AS n FROM fixed GROUP BY {gsel}bin),
b AS (SELECT {gsel}lo, hi, unnest(range(0, {bins}))::INT AS bin FROM rng)
SELECT {', '.join('b.' + c for c in by) + ', ' if by else ''}b.bin::INT AS bin,
       CASE WHEN b.bin >= {bins} THEN b.hi ELSE b.bin * ((b.hi - b.lo) / {bins}.0) + b.lo END AS lower,
       CASE WHEN b.bin + 1 >= {bins} THEN b.hi ELSE (b.bin + 1) * ((b.hi - b.lo) / {bins}.0) + b.lo END AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM b LEFT JOIN c ON {join_on2}"""
