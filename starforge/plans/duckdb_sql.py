"""The same results stated in DuckDB SQL, used to test the Spark jobs.

Each constant is a complete query over the raw tables registered as views
under their own names (``order_items``, ``products``, ...). The shared CTEs
restate the cleaning rules independently of the Spark code: plain numbers
are checked with anchored patterns, because DuckDB's casts round '2.5' to an
integer and accept padded text. When several raw rows share an order-line
key, the row kept is the smallest by the remaining columns in table order,
NULLs first, which is the row the Spark deduplication keeps.
"""

# Order lines: raw rows deduplicated by raw (order_id, item_seq), then parsed.
SILVER_ORDER_ITEMS_CTE = r"""
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id, item_seq
    ORDER BY dt NULLS FIRST, order_ts NULLS FIRST, customer_id NULLS FIRST,
             product_id NULLS FIRST, quantity NULLS FIRST, unit_price_currency NULLS FIRST,
             unit_price NULLS FIRST, discount_pct NULLS FIRST, tax_amount NULLS FIRST,
             channel NULLS FIRST, coupon_code NULLS FIRST, source_file NULLS FIRST) AS rn
  FROM order_items
),
one AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
silver_items AS (
  SELECT
    CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS dt,
    COALESCE(
      CASE WHEN regexp_matches(order_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
           THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches(order_ts, '^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}$')
           THEN try_strptime(order_ts, '%d-%m-%Y %H:%M') END) AS order_ts,
    customer_id, order_id,
    CASE WHEN regexp_matches(item_seq, '^-?[0-9]+$') THEN TRY_CAST(item_seq AS INTEGER) END AS item_seq,
    product_id,
    CASE WHEN regexp_matches(CASE WHEN quantity = 'Two' THEN '2' ELSE quantity END, '^-?[0-9]+$')
         THEN TRY_CAST(CASE WHEN quantity = 'Two' THEN '2' ELSE quantity END AS INTEGER) END AS quantity,
    unit_price_currency,
    CASE WHEN regexp_matches(replace(unit_price, '$', ''), '^-?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(replace(unit_price, '$', '') AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_matches(replace(discount_pct, '%', ''), '^-?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(replace(discount_pct, '%', '') AS DOUBLE) END AS discount_pct,
    TRY_CAST(regexp_replace(tax_amount, '[^0-9.\-]', '', 'g') AS DOUBLE) AS tax_amount,
    CASE WHEN channel = 'web' THEN 'Website' WHEN channel = 'app' THEN 'Mobile' ELSE channel END
      AS channel,
    lower(trim(coupon_code, ' ')) AS coupon_code,
    source_file
  FROM one
)"""

RATE_CASE = r"""CASE upper(trim({c}, ' '))
      WHEN 'INR' THEN 1.00::DOUBLE WHEN 'AED' THEN 24.18::DOUBLE WHEN 'AUD' THEN 57.55::DOUBLE
      WHEN 'CAD' THEN 62.93::DOUBLE WHEN 'GBP' THEN 117.98::DOUBLE WHEN 'SGD' THEN 68.18::DOUBLE
      WHEN 'USD' THEN 88.29::DOUBLE END"""

FACT_CTE = SILVER_ORDER_ITEMS_CTE + r""",
amounts AS (
  SELECT *, quantity * unit_price AS gross_amount FROM silver_items
),
discounted AS (
  SELECT *, CAST(ceil(gross_amount * (discount_pct / 100.0)) AS BIGINT) AS discount_amount
  FROM amounts
),
fact AS (
  SELECT
    CAST(year(dt) * 10000 + month(dt) * 100 + day(dt) AS INTEGER) AS date_id,
    dt AS transaction_date, order_ts AS transaction_ts, order_id AS transaction_id,
    customer_id, item_seq AS seq_no, product_id, channel, coupon_code,
    CAST(coupon_code IS NOT NULL AS INTEGER) AS coupon_flag,
    unit_price_currency, quantity, unit_price, gross_amount,
    discount_pct AS discount_percent, discount_amount, tax_amount,
    gross_amount - discount_amount + tax_amount AS net_amount,
    CAST(ceil((gross_amount - discount_amount + tax_amount) * """ + RATE_CASE.format(c="unit_price_currency") + r""") AS BIGINT)
      AS net_amount_inr
  FROM discounted
)"""

GOLD_FACT_ORDER_ITEMS_SQL = "WITH " + FACT_CTE + "\nSELECT * FROM fact"

EXACT_RATE_CASE = r"""CASE upper(trim(unit_price_currency, ' '))
      WHEN 'INR' THEN 1.00::DECIMAL(12,6) WHEN 'AED' THEN 24.18::DECIMAL(12,6)
      WHEN 'AUD' THEN 57.55::DECIMAL(12,6) WHEN 'CAD' THEN 62.93::DECIMAL(12,6)
      WHEN 'GBP' THEN 117.98::DECIMAL(12,6) WHEN 'SGD' THEN 68.18::DECIMAL(12,6)
      WHEN 'USD' THEN 88.29::DECIMAL(12,6) END"""

# The exact fact: the same deduplicated rows, with money parsed as decimals.
GOLD_FACT_ORDER_ITEMS_EXACT_SQL = "WITH " + SILVER_ORDER_ITEMS_CTE.replace(
    "    source_file\n  FROM one\n)",
    "    source_file,\n"
    "    CASE WHEN regexp_matches(replace(unit_price, '$', ''), '^-?[0-9]+(\\.[0-9]+)?$')\n"
    "         THEN TRY_CAST(replace(unit_price, '$', '') AS DECIMAL(18,4)) END AS x_price,\n"
    "    CASE WHEN regexp_matches(replace(discount_pct, '%', ''), '^-?[0-9]+(\\.[0-9]+)?$')\n"
    "         THEN TRY_CAST(replace(discount_pct, '%', '') AS DECIMAL(9,4)) END AS x_pct,\n"
    "    TRY_CAST(regexp_replace(tax_amount, '[^0-9.\\-]', '', 'g') AS DECIMAL(18,4)) AS x_tax\n"
    "  FROM one\n)") + r""",
g AS (
  SELECT *, CAST(CAST(quantity AS DECIMAL(10,0)) * x_price AS DECIMAL(22,4)) AS gross FROM silver_items
),
d AS (
  SELECT *, CAST(ceil(gross * x_pct * 0.01) AS BIGINT) AS disc FROM g
),
n AS (
  SELECT *, CAST(gross - CAST(disc AS DECIMAL(20,0)) + x_tax AS DECIMAL(24,4)) AS net FROM d
)
SELECT
  CAST(year(dt) * 10000 + month(dt) * 100 + day(dt) AS INTEGER) AS date_id,
  dt AS transaction_date, order_ts AS transaction_ts, order_id AS transaction_id,
  customer_id, item_seq AS seq_no, product_id, channel, coupon_code,
  CAST(coupon_code IS NOT NULL AS INTEGER) AS coupon_flag,
  unit_price_currency, quantity, x_price AS unit_price, gross AS gross_amount,
  x_pct AS discount_percent, disc AS discount_amount, x_tax AS tax_amount, net AS net_amount,
  CAST(ceil(net * """ + EXACT_RATE_CASE + r""") AS BIGINT) AS net_amount_inr
FROM n"""

# Dimensions (lineage left out: it names files and load times).
DIMENSIONS_CTE = r"""
sil_brands_all AS (
  SELECT upper(regexp_replace(brand_code, '[^A-Za-z0-9]', '', 'g')) AS brand_code,
         trim(brand_name, ' ') AS brand_name,
         CASE category_code WHEN 'GROCERY' THEN 'GRCY' WHEN 'BOOKS' THEN 'BKS'
              WHEN 'TOYS' THEN 'TOY' ELSE category_code END AS category_code
  FROM brands
),
sil_brands AS (
  SELECT brand_code, min(brand_name) AS brand_name, min(category_code) AS category_code
  FROM (SELECT *, row_number() OVER (PARTITION BY brand_code
                    ORDER BY brand_name NULLS FIRST, category_code NULLS FIRST) AS rn
        FROM sil_brands_all) WHERE rn = 1 GROUP BY brand_code
),
sil_categories AS (
  SELECT category_code, category_name FROM (
    SELECT upper(category_code) AS category_code, category_name,
           row_number() OVER (PARTITION BY upper(category_code) ORDER BY category_name NULLS FIRST) AS rn
    FROM categories) WHERE rn = 1
),
pairs AS (
  SELECT b.brand_code, b.brand_name, c.category_name
  FROM sil_brands b JOIN sil_categories c ON b.category_code = c.category_code
),
dim_products AS (
  SELECT p.product_id, upper(p.category_code) AS category_code,
         COALESCE(pr.category_name, 'Not Available') AS category_name,
         upper(p.brand_code) AS brand_code,
         COALESCE(pr.brand_name, 'Not Available') AS brand_name
  FROM products p LEFT JOIN pairs pr ON upper(p.brand_code) = pr.brand_code
),
sil_customers AS (
  SELECT customer_id, COALESCE(phone, 'N/A') AS phone, country_code, country, state
  FROM customers WHERE customer_id IS NOT NULL
),
regions(country, state, region) AS (VALUES
  ('India','MH','West'),('India','GJ','West'),('India','RJ','West'),
  ('India','KA','South'),('India','TN','South'),('India','TS','South'),('India','AP','South'),
  ('India','KL','South'),('India','UP','North'),('India','WB','North'),('India','DL','North'),
  ('Australia','VIC','SouthEast'),('Australia','WA','West'),('Australia','NSW','East'),
  ('Australia','QLD','NorthEast'),
  ('United Kingdom','ENG','England'),('United Kingdom','WLS','Wales'),
  ('United Kingdom','NIR','Northern Ireland'),('United Kingdom','SCT','Scotland'),
  ('United States','MA','NorthEast'),('United States','NJ','NorthEast'),
  ('United States','NY','NorthEast'),('United States','FL','South'),('United States','TX','South'),
  ('United States','CA','West'),
  ('United Arab Emirates','AUH','Abu Dhabi'),('United Arab Emirates','DU','Dubai'),
  ('United Arab Emirates','SHJ','Sharjah'),
  ('Singapore','SG','Singapore'),
  ('Canada','BC','West'),('Canada','AB','West'),('Canada','ON','East'),('Canada','QC','East'),
  ('Canada','NS','East'),('Canada','IL','Other')
),
dim_customers AS (
  SELECT c.country, c.state, c.customer_id, c.phone, c.country_code,
         COALESCE(r.region, 'Other') AS region, r.region IS NOT NULL AS mapped
  FROM sil_customers c LEFT JOIN regions r ON c.country = r.country AND c.state = r.state
),
cal_parsed AS (
  SELECT CASE WHEN regexp_matches(date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
              THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS d,
         CASE WHEN regexp_matches(year, '^-?[0-9]+$') THEN TRY_CAST(year AS INTEGER) END AS year,
         day_name
  FROM calendar
),
dim_date AS (
  SELECT DISTINCT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
         CASE WHEN upper(day_name[1]) || lower(day_name[2:]) IN ('Saturday', 'Sunday')
              THEN 1 ELSE 0 END AS is_weekend
  FROM (SELECT *, row_number() OVER (PARTITION BY d ORDER BY year NULLS FIRST,
                  day_name NULLS FIRST) AS rn FROM cal_parsed) WHERE rn = 1
)"""

WITH_FACT = "WITH " + FACT_CTE + "\n"
WITH_STAR = "WITH " + FACT_CTE + "," + DIMENSIONS_CTE + "\n"

REVENUE_BY_DAY_SQL = WITH_FACT + r"""
SELECT date_id, transaction_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
FROM fact WHERE date_id IS NOT NULL GROUP BY 1, 2"""

ROLLING_7DAY_REVENUE_SQL = WITH_FACT + r""",
daily AS (
  SELECT transaction_date AS day, count(*) AS lines, sum(net_amount_inr) AS net
  FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1
),
days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
),
filled AS (
  SELECT d.day, COALESCE(x.lines, 0) AS lines, CAST(COALESCE(x.net, 0) AS BIGINT) AS net_amount_inr
  FROM days d LEFT JOIN daily x ON d.day = x.day
)
SELECT day, lines, net_amount_inr,
       CAST(sum(net_amount_inr) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS rolling_7d_inr
FROM filled"""

CUSTOMER_COHORT_RETENTION_SQL = WITH_FACT + r""",
act AS (
  SELECT DISTINCT customer_id, year(transaction_date) * 12 + month(transaction_date) AS m
  FROM fact WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
firsts AS (SELECT customer_id, min(m) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1),
counts AS (
  SELECT f.cohort, a.m - f.cohort AS month_offset, count(*) AS active_customers
  FROM act a JOIN firsts f USING (customer_id) GROUP BY 1, 2
)
SELECT printf('%04d-%02d', (c.cohort - 1) // 12, (c.cohort - 1) % 12 + 1) AS cohort_month,
       CAST(c.month_offset AS INTEGER) AS month_offset, s.cohort_size, c.active_customers,
       c.active_customers / s.cohort_size AS retention
FROM counts c JOIN sizes s USING (cohort)"""

PRODUCT_PRICE_HISTORY_SQL = WITH_FACT + r"""
SELECT product_id, upper(trim(unit_price_currency, ' ')) AS currency,
       strftime(transaction_date, '%Y-%m') AS month, count(*) AS lines,
       min(unit_price) AS min_price, max(unit_price) AS max_price, avg(unit_price) AS avg_price
FROM fact
WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL AND unit_price IS NOT NULL
GROUP BY 1, 2, 3"""

BASKET_SIZE_DISTRIBUTION_SQL = WITH_FACT + r""",
sizes AS (SELECT transaction_id, count(*) AS n FROM fact WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT n AS lines_per_order, count(*) AS orders,
       count(*) / sum(count(*)) OVER () AS order_share
FROM sizes GROUP BY 1"""

HOURLY_ORDER_PROFILE_SQL = WITH_FACT + r"""
SELECT dayname(transaction_ts) AS day_of_week, CAST(hour(transaction_ts) AS INTEGER) AS hour,
       count(*) AS lines, count(DISTINCT transaction_id) AS orders,
       CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
FROM fact WHERE transaction_ts IS NOT NULL GROUP BY 1, 2"""

CURRENCY_EXPOSURE_BY_MONTH_SQL = WITH_FACT + r"""
SELECT strftime(transaction_date, '%Y-%m') AS month, upper(trim(unit_price_currency, ' ')) AS currency,
       count(*) AS lines, sum(net_amount) AS net_amount, CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""

DISCOUNT_DEPTH_BY_CATEGORY_SQL = WITH_STAR + r"""
, codes AS (SELECT DISTINCT product_id, category_code FROM dim_products WHERE product_id IS NOT NULL),
tagged AS (
  SELECT f.*, CASE WHEN c.product_id IS NULL THEN 'Unknown' ELSE c.category_code END AS cat
  FROM fact f LEFT JOIN codes c ON f.product_id = c.product_id
)
SELECT cat AS category_code, discount_percent, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM tagged GROUP BY 1, 2"""

RETURNS_BY_PRODUCT_SQL = WITH_FACT + r"""
SELECT product_id, count(*) AS return_lines, CAST(sum(-quantity) AS BIGINT) AS returned_units,
       CAST(sum(net_amount_inr) AS BIGINT) AS refund_inr
FROM fact WHERE quantity < 0 GROUP BY 1"""

CHANNEL_MIX_BY_MONTH_SQL = WITH_FACT + r""",
agg AS (
  SELECT strftime(transaction_date, '%Y-%m') AS month, channel, count(*) AS lines,
         count(DISTINCT transaction_id) AS orders, CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
  FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, lines / sum(lines) OVER (PARTITION BY month) AS line_share FROM agg"""

COUPON_USAGE_BY_MONTH_SQL = WITH_FACT + r"""
SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS lines,
       CAST(sum(coupon_flag) AS BIGINT) AS coupon_lines, sum(coupon_flag) / count(*) AS coupon_share,
       count(DISTINCT coupon_code) AS distinct_coupons
FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1"""

TOP_PRODUCTS_BY_REVENUE_SQL = WITH_FACT + r""",
agg AS (
  SELECT product_id, CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr, count(*) AS lines
  FROM fact WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY revenue_inr DESC, product_id) AS INTEGER) AS rank,
       product_id, revenue_inr, lines
FROM agg WHERE revenue_inr IS NOT NULL ORDER BY revenue_inr DESC, product_id LIMIT 10"""

TOP_CUSTOMERS_BY_REVENUE_SQL = WITH_FACT + r""",
agg AS (
  SELECT customer_id, CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr,
         count(DISTINCT transaction_id) AS orders, count(*) AS lines
  FROM fact WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY revenue_inr DESC, customer_id) AS INTEGER) AS rank,
       customer_id, revenue_inr, orders, lines
FROM agg WHERE revenue_inr IS NOT NULL ORDER BY revenue_inr DESC, customer_id LIMIT 10"""

ORDER_SUMMARIES_SQL = WITH_FACT + r"""
SELECT transaction_id, min(customer_id) AS customer_id, min(transaction_date) AS transaction_date,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, sum(gross_amount) AS gross_amount,
       CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr,
       count(DISTINCT upper(trim(unit_price_currency, ' '))) AS currencies
FROM fact WHERE transaction_id IS NOT NULL GROUP BY 1"""

CUSTOMER_ORDER_STATS_SQL = WITH_FACT + r"""
SELECT customer_id, count(DISTINCT transaction_id) AS orders, count(*) AS lines,
       CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date, count(DISTINCT transaction_date) AS active_days
FROM fact WHERE customer_id IS NOT NULL GROUP BY 1"""

WEEKEND_VS_WEEKDAY_REVENUE_SQL = WITH_STAR + r"""
, tagged AS (SELECT f.*, d.is_weekend FROM fact f LEFT JOIN dim_date d ON f.date_id = d.date_id)
SELECT CAST(is_weekend AS INTEGER) AS is_weekend, count(*) AS lines,
       CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr, avg(net_amount_inr) AS avg_line_inr
FROM tagged GROUP BY 1"""

REVENUE_BY_REGION_MONTH_SQL = WITH_STAR + r"""
, regs AS (SELECT DISTINCT customer_id, region FROM dim_customers),
tagged AS (
  SELECT f.*, CASE WHEN r.customer_id IS NULL THEN 'Unknown' ELSE r.region END AS reg
  FROM fact f LEFT JOIN regs r ON f.customer_id = r.customer_id
  WHERE f.transaction_date IS NOT NULL
)
SELECT reg AS region, strftime(transaction_date, '%Y-%m') AS month, count(*) AS lines,
       count(DISTINCT customer_id) AS customers, CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
FROM tagged GROUP BY 1, 2"""

REVENUE_BY_CATEGORY_BRAND_SQL = WITH_STAR + r"""
, names AS (SELECT DISTINCT product_id, category_name, brand_name FROM dim_products
            WHERE product_id IS NOT NULL),
tagged AS (
  SELECT f.*, CASE WHEN n.product_id IS NULL THEN 'Unknown' ELSE n.category_name END AS cat,
         CASE WHEN n.product_id IS NULL THEN 'Unknown' ELSE n.brand_name END AS brand
  FROM fact f LEFT JOIN names n ON f.product_id = n.product_id
)
SELECT cat AS category_name, brand AS brand_name, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
FROM tagged GROUP BY 1, 2"""

UNCONVERTIBLE_CURRENCY_LINES_SQL = WITH_FACT + r"""
SELECT unit_price_currency, count(*) AS lines, sum(net_amount) AS net_amount
FROM fact
WHERE upper(trim(unit_price_currency, ' ')) NOT IN ('INR', 'AED', 'AUD', 'CAD', 'GBP', 'SGD', 'USD')
   OR unit_price_currency IS NULL
GROUP BY 1"""

PREVIEW_ORDER_LINES_SQL = WITH_FACT + r"""
SELECT * FROM fact ORDER BY transaction_id NULLS LAST, seq_no NULLS LAST LIMIT 20"""

FACT_ORPHAN_KEYS_SQL = WITH_STAR + r"""
, c AS (SELECT DISTINCT customer_id AS k FROM dim_customers),
p AS (SELECT DISTINCT product_id AS k FROM dim_products WHERE product_id IS NOT NULL),
d AS (SELECT DISTINCT date_id AS k FROM dim_date WHERE date_id IS NOT NULL),
fc AS (SELECT f.customer_id AS k, c.k IS NULL AS orphan FROM fact f LEFT JOIN c ON f.customer_id = c.k),
fp AS (SELECT f.product_id AS k, p.k IS NULL AS orphan FROM fact f LEFT JOIN p ON f.product_id = p.k),
fd AS (SELECT CAST(f.date_id AS VARCHAR) AS k, d.k IS NULL AS orphan FROM fact f LEFT JOIN d ON f.date_id = d.k),
allk AS (
  SELECT 'customer' AS dimension, * FROM fc UNION ALL SELECT 'product', * FROM fp
  UNION ALL SELECT 'date', * FROM fd
)
SELECT dimension, CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_lines,
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS null_key_lines,
       count(DISTINCT k) FILTER (WHERE orphan) AS orphan_keys
FROM allk GROUP BY 1"""

PRODUCTS_MISSING_NAMES_SQL = "WITH " + DIMENSIONS_CTE + r"""
SELECT product_id, brand_code, category_code, brand_name, category_name FROM dim_products
WHERE brand_name = 'Not Available' OR category_name = 'Not Available'"""

CUSTOMERS_UNMAPPED_REGION_SQL = "WITH " + DIMENSIONS_CTE + r"""
SELECT country, state, count(*) AS customers, count(DISTINCT customer_id) AS distinct_ids
FROM dim_customers WHERE NOT mapped GROUP BY 1, 2"""

DUPLICATE_ORDER_ITEM_KEYS_SQL = r"""
SELECT order_id, item_seq, count(*) AS row_count FROM order_items GROUP BY 1, 2 HAVING count(*) > 1"""

DUPLICATE_CUSTOMER_IDS_SQL = r"""
SELECT customer_id, count(*) AS row_count FROM customers WHERE customer_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

DUPLICATE_PRODUCT_IDS_SQL = r"""
SELECT product_id, count(*) AS row_count FROM products WHERE product_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

DISTINCT_BRAND_CATEGORIES_SQL = r"""
SELECT DISTINCT CASE category_code WHEN 'GROCERY' THEN 'GRCY' WHEN 'BOOKS' THEN 'BKS'
                WHEN 'TOYS' THEN 'TOY' ELSE category_code END AS category_code FROM brands"""

TABLE_SHAPES_SQL = r"""
SELECT 'order_items' AS table_name, count(*) AS row_count, 14 AS column_count FROM order_items
UNION ALL SELECT 'products', count(*), 12 FROM products
UNION ALL SELECT 'brands', count(*), 3 FROM brands
UNION ALL SELECT 'categories', count(*), 2 FROM categories
UNION ALL SELECT 'customers', count(*), 5 FROM customers
UNION ALL SELECT 'calendar', count(*), 5 FROM calendar
UNION ALL SELECT 'api_responses', count(*), 5 FROM api_responses"""

LATE_ORDER_LINES_SQL = r"""
WITH x AS (
  SELECT order_id,
         CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS d,
         CAST(try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d')
              AS DATE) AS landing
  FROM order_items
)
SELECT CAST(landing - d AS INTEGER) AS days_late, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM x WHERE d IS NOT NULL GROUP BY 1"""

# Raw order-line checks, in the order the reasons are listed.
_RAW_PARSED = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS p_dt,
    COALESCE(
      CASE WHEN regexp_matches(order_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
           THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches(order_ts, '^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}$')
           THEN try_strptime(order_ts, '%d-%m-%Y %H:%M') END) AS p_ts,
    CASE WHEN regexp_matches(item_seq, '^-?[0-9]+$') THEN TRY_CAST(item_seq AS INTEGER) END AS p_seq,
    CASE WHEN regexp_matches(CASE WHEN quantity = 'Two' THEN '2' ELSE quantity END, '^-?[0-9]+$')
         THEN TRY_CAST(CASE WHEN quantity = 'Two' THEN '2' ELSE quantity END AS INTEGER) END AS p_qty,
    CASE WHEN regexp_matches(replace(unit_price, '$', ''), '^-?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(replace(unit_price, '$', '') AS DOUBLE) END AS p_price,
    CASE WHEN regexp_matches(replace(discount_pct, '%', ''), '^-?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(replace(discount_pct, '%', '') AS DOUBLE) END AS p_pct,
    TRY_CAST(regexp_replace(tax_amount, '[^0-9.\-]', '', 'g') AS DOUBLE) AS p_tax
  FROM order_items
)"""

QUARANTINE_ORDER_ITEMS_SQL = "WITH " + _RAW_PARSED + r""",
r AS (
  SELECT * EXCLUDE (p_dt, p_ts, p_seq, p_qty, p_price, p_pct, p_tax),
    list_filter([
      CASE WHEN order_id IS NULL THEN 'order_id' END,
      CASE WHEN dt IS NOT NULL AND p_dt IS NULL THEN 'dt' END,
      CASE WHEN order_ts IS NOT NULL AND p_ts IS NULL THEN 'order_ts' END,
      CASE WHEN item_seq IS NOT NULL AND p_seq IS NULL THEN 'item_seq' END,
      CASE WHEN quantity IS NOT NULL AND p_qty IS NULL THEN 'quantity' END,
      CASE WHEN unit_price IS NOT NULL AND p_price IS NULL THEN 'unit_price' END,
      CASE WHEN discount_pct IS NOT NULL AND p_pct IS NULL THEN 'discount_pct' END,
      CASE WHEN tax_amount IS NOT NULL AND p_tax IS NULL THEN 'tax_amount' END,
      CASE WHEN upper(trim(unit_price_currency, ' ')) IN ('INR', 'AED', 'AUD', 'CAD', 'GBP', 'SGD', 'USD')
           THEN NULL ELSE 'currency' END], lambda x: x IS NOT NULL) AS reasons
  FROM parsed
)
SELECT * FROM r WHERE len(reasons) > 0"""

PARSE_FAILURES_BY_COLUMN_SQL = "WITH " + _RAW_PARSED + r""",
prod AS (
  SELECT weight_grams, length_cm, width_cm, height_cm, rating_count,
    CASE WHEN regexp_matches(replace(weight_grams, 'g', ''), '^-?[0-9]+$')
         THEN TRY_CAST(replace(weight_grams, 'g', '') AS INTEGER) END AS p_w,
    CASE WHEN regexp_matches(replace(length_cm, ',', '.'), '^-?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(replace(length_cm, ',', '.') AS DOUBLE) END AS p_l,
    CASE WHEN regexp_matches(width_cm, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(width_cm AS DOUBLE) END AS p_wi,
    CASE WHEN regexp_matches(height_cm, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(height_cm AS DOUBLE) END AS p_h,
    CASE WHEN regexp_matches(rating_count, '^-?[0-9]+$') THEN TRY_CAST(rating_count AS INTEGER) END AS p_r
  FROM products
),
cells AS (
  SELECT 'order_items' AS table_name, 'dt' AS column_name, dt AS raw_value FROM parsed WHERE dt IS NOT NULL AND p_dt IS NULL
  UNION ALL SELECT 'order_items', 'order_ts', order_ts FROM parsed WHERE order_ts IS NOT NULL AND p_ts IS NULL
  UNION ALL SELECT 'order_items', 'item_seq', item_seq FROM parsed WHERE item_seq IS NOT NULL AND p_seq IS NULL
  UNION ALL SELECT 'order_items', 'quantity', quantity FROM parsed WHERE quantity IS NOT NULL AND p_qty IS NULL
  UNION ALL SELECT 'order_items', 'unit_price', unit_price FROM parsed WHERE unit_price IS NOT NULL AND p_price IS NULL
  UNION ALL SELECT 'order_items', 'discount_pct', discount_pct FROM parsed WHERE discount_pct IS NOT NULL AND p_pct IS NULL
  UNION ALL SELECT 'order_items', 'tax_amount', tax_amount FROM parsed WHERE tax_amount IS NOT NULL AND p_tax IS NULL
  UNION ALL SELECT 'products', 'weight_grams', weight_grams FROM prod WHERE weight_grams IS NOT NULL AND p_w IS NULL
  UNION ALL SELECT 'products', 'length_cm', length_cm FROM prod WHERE length_cm IS NOT NULL AND p_l IS NULL
  UNION ALL SELECT 'products', 'width_cm', width_cm FROM prod WHERE width_cm IS NOT NULL AND p_wi IS NULL
  UNION ALL SELECT 'products', 'height_cm', height_cm FROM prod WHERE height_cm IS NOT NULL AND p_h IS NULL
  UNION ALL SELECT 'products', 'rating_count', rating_count FROM prod WHERE rating_count IS NOT NULL AND p_r IS NULL
)
SELECT table_name, column_name, raw_value, count(*) AS occurrences FROM cells GROUP BY 1, 2, 3"""

# -- API replies --------------------------------------------------------------------------------

JUDGED_CTE = r"""
judged AS (
  SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day,
    CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json' END AS reject_reason
  FROM api_responses
)"""

VALIDATE_API_RESPONSES_SQL = "WITH " + JUDGED_CTE + r"""
SELECT response_id, feed, fetched_at, status, reject_reason FROM judged"""

_KEY = r"""CASE feed WHEN 'aqi' THEN 'AQI_Data' WHEN 'mandi' THEN 'Mandi_Data' WHEN 'nasa' THEN 'Nasa_data' END
    || '/' || strftime({d}, '%m-%Y') || '/' ||
    CASE feed WHEN 'aqi' THEN 'aqi_data' WHEN 'mandi' THEN 'mandi_data' WHEN 'nasa' THEN 'nasa_data' END
    || '_' || strftime({d}, '%Y%m%d') || '.json'"""

API_SNAPSHOT_KEYS_SQL = r"""
SELECT response_id, feed, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_date,
  """ + _KEY.format(d="CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)") + r""" AS snapshot_key
FROM api_responses"""

SNAPSHOTS_CTE = JUDGED_CTE + r""",
snaps AS (
  SELECT feed, day AS snapshot_date, """ + _KEY.format(d="day") + r""" AS snapshot_key,
         response_id, fetched_at, body
  FROM (SELECT *, row_number() OVER (PARTITION BY feed, day ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM judged WHERE reject_reason IS NULL) WHERE rn = 1
)"""

LAND_API_SNAPSHOTS_SQL = "WITH " + SNAPSHOTS_CTE + "\nSELECT * FROM snaps"

API_FEED_DAILY_STATUS_SQL = "WITH " + JUDGED_CTE + r"""
SELECT feed, day AS fetch_date, count(*) AS fetches,
       count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reject_reason = 'http_status') AS http_rejects,
       count(*) FILTER (WHERE reject_reason = 'invalid_json') AS json_rejects,
       max(fetched_at) FILTER (WHERE reject_reason IS NULL) AS last_accepted_at
FROM judged GROUP BY 1, 2"""

API_SNAPSHOT_GAPS_SQL = "WITH " + JUDGED_CTE + r""",
span AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS d FROM judged),
feeds AS (SELECT DISTINCT feed FROM judged),
per AS (SELECT feed, day, count(*) FILTER (WHERE reject_reason IS NULL) AS acc FROM judged GROUP BY 1, 2)
SELECT f.feed, s.d AS missing_date, CAST(p.feed IS NOT NULL AS INTEGER) AS had_fetches
FROM feeds f CROSS JOIN span s LEFT JOIN per p ON p.feed = f.feed AND p.day = s.d
WHERE COALESCE(p.acc, 0) = 0"""

_NUM = r"""CASE WHEN regexp_matches(json_extract_string(r, '$.{f}'), '^-?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(json_extract_string(r, '$.{f}') AS DOUBLE) END"""

AIR_QUALITY_READINGS_SQL = "WITH " + SNAPSHOTS_CTE + r""",
recs AS (
  SELECT snapshot_date, unnest(CAST(json_extract(body, '$.records') AS JSON[])) AS r
  FROM snaps WHERE feed = 'aqi' AND json_type(body, '$.records') = 'ARRAY'
)
SELECT snapshot_date,
  json_extract_string(r, '$.station') AS station, json_extract_string(r, '$.city') AS city,
  json_extract_string(r, '$.state') AS state, json_extract_string(r, '$.pollutant_id') AS pollutant_id,
  CASE WHEN regexp_matches(json_extract_string(r, '$.last_update'), '^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
       THEN try_strptime(json_extract_string(r, '$.last_update'), '%d-%m-%Y %H:%M:%S') END AS last_update,
  """ + _NUM.format(f="min_value") + r""" AS min_value,
  """ + _NUM.format(f="max_value") + r""" AS max_value,
  """ + _NUM.format(f="avg_value") + r""" AS avg_value
FROM recs"""

AIR_QUALITY_CITY_DAILY_SQL = "WITH q AS (" + AIR_QUALITY_READINGS_SQL.replace("WITH ", "WITH ", 1) + r""")
SELECT snapshot_date, city, pollutant_id, count(*) AS readings, count(DISTINCT station) AS stations,
       avg(avg_value) AS mean_avg_value, max(max_value) AS max_value
FROM q GROUP BY 1, 2, 3"""

MARKET_PRICE_READINGS_SQL = "WITH " + SNAPSHOTS_CTE + r""",
recs AS (
  SELECT snapshot_date, unnest(CAST(json_extract(body, '$.records') AS JSON[])) AS r
  FROM snaps WHERE feed = 'mandi' AND json_type(body, '$.records') = 'ARRAY'
)
SELECT snapshot_date,
  json_extract_string(r, '$.state') AS state, json_extract_string(r, '$.district') AS district,
  json_extract_string(r, '$.market') AS market, json_extract_string(r, '$.commodity') AS commodity,
  json_extract_string(r, '$.variety') AS variety,
  CASE WHEN regexp_matches(json_extract_string(r, '$.arrival_date'), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
       THEN CAST(try_strptime(json_extract_string(r, '$.arrival_date'), '%d/%m/%Y') AS DATE) END AS arrival_date,
  """ + _NUM.format(f="min_price") + r""" AS min_price,
  """ + _NUM.format(f="max_price") + r""" AS max_price,
  """ + _NUM.format(f="modal_price") + r""" AS modal_price
FROM recs"""

ASTRONOMY_PICTURE_CATALOG_SQL = "WITH " + SNAPSHOTS_CTE + r"""
SELECT snapshot_date,
  CASE WHEN regexp_matches(json_extract_string(body, '$.date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN CAST(try_strptime(json_extract_string(body, '$.date'), '%Y-%m-%d') AS DATE) END AS picture_date,
  json_extract_string(body, '$.title') AS title, json_extract_string(body, '$.media_type') AS media_type,
  json_extract_string(body, '$.url') AS url,
  CAST(len(regexp_extract_all(json_extract_string(body, '$.explanation'), '[^ \t\n\r\f\v]+')) AS INTEGER)
    AS explanation_words
FROM snaps WHERE feed = 'nasa'"""

FREQUENT_PRODUCT_PAIRS_SQL = WITH_FACT + r""",
held AS (SELECT DISTINCT transaction_id, product_id FROM fact
         WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
orders AS (SELECT count(DISTINCT transaction_id) AS n FROM fact WHERE transaction_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*) / (SELECT n FROM orders) AS support
FROM held a JOIN held b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5"""

PRICE_OUTLIER_LINES_SQL = WITH_FACT + r""",
base AS (
  SELECT transaction_id, seq_no, product_id,
         unit_price * """ + RATE_CASE.format(c="unit_price_currency") + r""" AS price_inr
  FROM fact WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
    AND upper(trim(unit_price_currency, ' ')) IN ('INR', 'AED', 'AUD', 'CAD', 'GBP', 'SGD', 'USD')
),
med AS (
  SELECT product_id, quantile_disc(price_inr, 0.5) AS median_inr, count(*) AS n
  FROM base GROUP BY 1 HAVING count(*) >= 5
),
dev AS (SELECT b.*, m.median_inr, abs(b.price_inr - m.median_inr) AS d FROM base b JOIN med m USING (product_id)),
mad AS (SELECT product_id, quantile_disc(d, 0.5) AS mad_inr FROM dev GROUP BY 1)
SELECT transaction_id, seq_no, product_id, price_inr, median_inr, mad_inr
FROM dev JOIN mad USING (product_id) WHERE mad_inr > 0 AND d > 5 * mad_inr"""

ORDER_KEY_CONFLICTS_SQL = r"""
SELECT order_id, item_seq, count(*) AS rows,
       count(DISTINCT [dt, order_ts, customer_id, product_id, quantity, unit_price_currency,
                       unit_price, discount_pct, tax_amount, channel, coupon_code]::VARCHAR) AS payloads,
       count(DISTINCT source_file) AS files, min(source_file) AS first_file, max(source_file) AS last_file,
       CASE WHEN count(DISTINCT [dt, order_ts, customer_id, product_id, quantity, unit_price_currency,
                       unit_price, discount_pct, tax_amount, channel, coupon_code]::VARCHAR) > 1
            THEN 'conflict' ELSE 'repeat' END AS kind
FROM order_items GROUP BY 1, 2 HAVING count(*) > 1"""

SNAPSHOT_DOCUMENT_STATS_SQL = "WITH " + SNAPSHOTS_CTE + r""",
d AS (
  SELECT feed, strftime(snapshot_date, '%Y-%m') AS month, octet_length(encode(body)) AS bytes,
         CASE WHEN json_type(body, '$.records') = 'ARRAY' THEN json_array_length(body, '$.records') END AS n
  FROM snaps
)
SELECT feed, month, count(*) AS snapshots, avg(bytes) AS avg_bytes, max(bytes) AS max_bytes,
       min(n) AS min_records, max(n) AS max_records, CAST(sum(n) AS BIGINT) AS records,
       count(*) FILTER (WHERE n IS NULL) AS without_records
FROM d GROUP BY 1, 2"""

# -- layers, without the load and processing times (they differ per run) -------------------------

_PLAIN_DOUBLE = r"""CASE WHEN regexp_matches({c}, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST({c} AS DOUBLE) END"""
_PLAIN_INT = r"""CASE WHEN regexp_matches({c}, '^-?[0-9]+$') THEN TRY_CAST({c} AS INTEGER) END"""

BRONZE_PRODUCTS_TYPED_SQL = r"""
SELECT product_id, sku, category_code, brand_code, color, size, material, weight_grams, length_cm,
  """ + _PLAIN_DOUBLE.format(c="width_cm") + r""" AS width_cm,
  """ + _PLAIN_DOUBLE.format(c="height_cm") + r""" AS height_cm,
  """ + _PLAIN_INT.format(c="rating_count") + r""" AS rating_count
FROM products"""

BRONZE_CALENDAR_TYPED_SQL = r"""
SELECT date, """ + _PLAIN_INT.format(c="year") + r""" AS year, day_name,
  """ + _PLAIN_INT.format(c="quarter") + r""" AS quarter,
  """ + _PLAIN_INT.format(c="week_of_year") + r""" AS week_of_year
FROM calendar"""

SILVER_PRODUCTS_CLEAN_SQL = r"""
SELECT product_id, sku, upper(category_code) AS category_code, upper(brand_code) AS brand_code, color, size,
  CASE material WHEN 'Coton' THEN 'Cotton' WHEN 'Ruber' THEN 'Rubber' WHEN 'Alumium' THEN 'Aluminium'
       ELSE material END AS material,
  """ + _PLAIN_INT.format(c="replace(weight_grams, 'g', '')") + r""" AS weight_grams,
  """ + _PLAIN_DOUBLE.format(c="replace(length_cm, ',', '.')") + r""" AS length_cm,
  """ + _PLAIN_DOUBLE.format(c="width_cm") + r""" AS width_cm,
  """ + _PLAIN_DOUBLE.format(c="height_cm") + r""" AS height_cm,
  COALESCE(abs(""" + _PLAIN_INT.format(c="rating_count") + r"""), 0) AS rating_count
FROM products"""

SILVER_CUSTOMERS_CLEAN_SQL = r"""
SELECT customer_id, COALESCE(phone, 'N/A') AS phone, country_code, country, state
FROM customers WHERE customer_id IS NOT NULL"""

SILVER_BRANDS_CLEAN_SQL = "WITH " + DIMENSIONS_CTE + r"""
SELECT brand_code, brand_name, category_code FROM sil_brands"""

SILVER_CATEGORIES_CLEAN_SQL = "WITH " + DIMENSIONS_CTE + r"""
SELECT category_code, category_name FROM sil_categories"""

_CALENDAR_ONE = r"""
cal AS (
  SELECT CASE WHEN regexp_matches(date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
              THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END AS date,
         """ + _PLAIN_INT.format(c="year") + r""" AS year, day_name,
         """ + _PLAIN_INT.format(c="quarter") + r""" AS quarter,
         """ + _PLAIN_INT.format(c="week_of_year") + r""" AS week_of_year
  FROM calendar
),
cal_one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY year NULLS FIRST, day_name NULLS FIRST,
                                 quarter NULLS FIRST, week_of_year NULLS FIRST) AS rn FROM cal)
  WHERE rn = 1
),
sil_cal AS (
  SELECT date, year, upper(day_name[1]) || lower(day_name[2:]) AS day_name,
         'Q' || quarter || '-' || year AS quarter,
         'Week' || abs(week_of_year) || '-' || year AS week
  FROM cal_one
)"""

SILVER_CALENDAR_CLEAN_SQL = "WITH " + _CALENDAR_ONE + "\nSELECT * FROM sil_cal"

GOLD_DIM_DATE_CLEAN_SQL = "WITH " + _CALENDAR_ONE + r"""
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_id, date, year,
       monthname(date) AS month_name, day_name,
       CASE WHEN day_name IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS is_weekend, quarter, week
FROM sil_cal"""

GOLD_DIM_CUSTOMERS_CLEAN_SQL = "WITH " + DIMENSIONS_CTE + r"""
SELECT country, state, customer_id, phone, country_code, region FROM dim_customers"""

GOLD_DIM_PRODUCTS_CLEAN_SQL = "WITH " + DIMENSIONS_CTE + r""",
sp AS (""" + SILVER_PRODUCTS_CLEAN_SQL + r""")
SELECT sp.product_id, sp.sku, sp.category_code, COALESCE(pr.category_name, 'Not Available') AS category_name,
       sp.brand_code, COALESCE(pr.brand_name, 'Not Available') AS brand_name, sp.color, sp.size, sp.material,
       sp.weight_grams, sp.length_cm, sp.width_cm, sp.height_cm, sp.rating_count
FROM sp LEFT JOIN pairs pr ON sp.brand_code = pr.brand_code"""

SILVER_ORDER_ITEMS_CLEAN_SQL = "WITH " + SILVER_ORDER_ITEMS_CTE + "\nSELECT * FROM silver_items"

# -- connected groups, by recursive reachability (fine for test-sized data) -----------------------

CUSTOMER_IDENTITY_GROUPS_SQL = r"""
WITH RECURSIVE c AS (
  SELECT customer_id, regexp_replace(COALESCE(phone, 'N/A'), '[^0-9]', '', 'g') AS k
  FROM customers WHERE customer_id IS NOT NULL
),
links AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
  FROM c a JOIN c b ON a.k = b.k WHERE length(a.k) >= 7 AND a.customer_id <> b.customer_id
),
ids AS (SELECT DISTINCT customer_id FROM c),
reach(node, other) AS (
  SELECT customer_id, customer_id FROM ids
  UNION
  SELECT r.node, l.dst FROM reach r JOIN links l ON r.other = l.src
),
grp AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node AS customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grp"""

PRODUCT_COPURCHASE_CLUSTERS_SQL = "WITH RECURSIVE " + FACT_CTE + r""",
held AS (SELECT DISTINCT transaction_id, product_id FROM fact
         WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (
  SELECT a.product_id AS pa, b.product_id AS pb
  FROM held a JOIN held b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 5
),
links AS (SELECT pa AS src, pb AS dst FROM pairs UNION SELECT pb, pa FROM pairs),
nodes AS (SELECT DISTINCT src AS p FROM links),
reach(node, other) AS (
  SELECT p, p FROM nodes
  UNION
  SELECT r.node, l.dst FROM reach r JOIN links l ON r.other = l.src
),
grp AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT node AS product_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM grp"""
