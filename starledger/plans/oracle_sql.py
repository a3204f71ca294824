"""Oracle SQL (DuckDB dialect) for the queries of this package, used by the tests.

Each constant states, in plain SQL over the raw tables (registered as views
under their names), what one query returns. The tests run the Spark job and
this SQL on the same small tables and compare the results. Date parsing is
spelled out with anchored patterns, exactly like the strict parser.
"""

from __future__ import annotations


def strict_date(col: str) -> str:
    """SQL for the strict order-date parser applied to ``col``."""
    return f"""(CASE
  WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN CAST(try_strptime({col}, '%d-%m-%Y') AS DATE)
  WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE)
  WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE)
END)"""


# Unicode white space plus the ASCII separator controls, as an RE2 class.
WHITE_SPACE_RE2 = r"[\t\n\x{0B}\f\r\x{85}\x{1C}-\x{1F}\pZ]"

WATERMARK_CTE = """wm AS (
  SELECT coalesce(max(last_load_date), TIMESTAMP '1900-01-01') AS w, coalesce(max(batch_id), 0) AS b
  FROM load_tracker)"""

PARSED_HEADERS_CTE = f"""parsed AS (
  SELECT order_id, {strict_date('order_date')} AS order_date, order_date AS order_date_text,
         customer_name, state, city, landed_at
  FROM order_headers)"""

# A first full load: watermark 1900-01-01, the star and the staging model.
FIRST_LOAD_CTES = f"""{PARSED_HEADERS_CTE},
kept AS (SELECT * FROM parsed WHERE CAST(order_date AS TIMESTAMP) > TIMESTAMP '1900-01-01'),
loaded AS (SELECT * FROM order_lines WHERE order_id IN (SELECT order_id FROM kept WHERE order_id IS NOT NULL)),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_name NULLS FIRST, state NULLS FIRST, city NULLS FIRST) AS BIGINT)
           AS customer_id, customer_name, state, city
  FROM (SELECT DISTINCT customer_name, state, city FROM kept)),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY category NULLS FIRST, sub_category NULLS FIRST) AS BIGINT) AS product_id,
         category, sub_category
  FROM (SELECT DISTINCT category, sub_category FROM loaded)),
dim_date AS (
  SELECT DISTINCT order_date AS date, CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month
  FROM kept),
fact AS (
  SELECT k.order_id, k.order_date, c.customer_id, p.product_id, l.quantity, l.amount, l.profit
  FROM kept k JOIN order_lines l ON k.order_id = l.order_id
  JOIN dim_customers c ON k.customer_name IS NOT DISTINCT FROM c.customer_name
    AND k.state IS NOT DISTINCT FROM c.state AND k.city IS NOT DISTINCT FROM c.city
  JOIN dim_products p ON l.category IS NOT DISTINCT FROM p.category
    AND l.sub_category IS NOT DISTINCT FROM p.sub_category),
stg AS (
  SELECT order_id, order_date, customer_id, product_id, quantity, amount, profit FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date ASC NULLS LAST, amount DESC NULLS LAST,
      profit DESC NULLS LAST, quantity DESC NULLS LAST, product_id ASC NULLS LAST, customer_id ASC NULLS LAST) AS rn
    FROM fact WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0 AND profit >= -2 * amount)
  WHERE rn = 1)"""

STRICT_DATE_TEXTS_SQL = f"""
SELECT DISTINCT order_date AS order_date_text, {strict_date('order_date')} AS order_date
FROM order_headers WHERE order_date IS NOT NULL"""

BLANK_NORMALIZED_TEXTS_SQL = f"""
SELECT DISTINCT order_date AS order_date_text,
  CASE WHEN order_date IS NULL OR order_date IN ('', 'nan') THEN NULL
       ELSE regexp_replace(order_date, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g') END AS cleaned
FROM order_headers"""

TRACKER_STATE_SQL = f"""
WITH {WATERMARK_CTE}
SELECT w AS last_load_date, CAST(b AS BIGINT) AS last_batch_id, CAST(b + 1 AS BIGINT) AS next_batch_id FROM wm"""

INCREMENTAL_EXTRACT_SQL = f"""
WITH {WATERMARK_CTE}, {PARSED_HEADERS_CTE},
counts AS (SELECT order_id, count(*) AS n FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT p.order_id, p.order_date, p.customer_name, p.state, p.city, CAST(coalesce(c.n, 0) AS BIGINT) AS line_count
FROM parsed p LEFT JOIN counts c ON p.order_id = c.order_id
WHERE CAST(p.order_date AS TIMESTAMP) > (SELECT w FROM wm)"""

NEW_DATA_PROBE_SQL = f"""
WITH {WATERMARK_CTE}, {PARSED_HEADERS_CTE}
SELECT count(*) > 0 AS has_new, count(*) AS new_rows, count(DISTINCT order_id) AS new_orders,
       (SELECT w FROM wm) AS watermark
FROM parsed WHERE CAST(order_date AS TIMESTAMP) > (SELECT w FROM wm)"""

LATE_ORDER_REPORT_SQL = f"""
WITH {WATERMARK_CTE}, {PARSED_HEADERS_CTE}
SELECT count(*) AS skipped_rows, count(DISTINCT order_id) AS skipped_orders,
       min(order_date) AS earliest_date, max(order_date) AS latest_date
FROM parsed
WHERE order_date <= (SELECT CAST(w AS DATE) FROM wm)
  AND landed_at >= (SELECT CAST(CAST(w AS DATE) + 1 AS TIMESTAMP) FROM wm)"""

LATE_LINES_REPORT_SQL = f"""
WITH {WATERMARK_CTE}, {PARSED_HEADERS_CTE},
loaded AS (SELECT DISTINCT order_id FROM parsed
           WHERE order_id IS NOT NULL AND order_date <= (SELECT CAST(w AS DATE) FROM wm))
SELECT l.order_id, count(*) AS late_lines, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(20,2)) AS late_amount
FROM order_lines l JOIN loaded o ON l.order_id = o.order_id
WHERE l.landed_at >= (SELECT CAST(CAST(w AS DATE) + 1 AS TIMESTAMP) FROM wm)
GROUP BY l.order_id"""

DIM_CUSTOMERS_SQL = f"WITH {FIRST_LOAD_CTES} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {FIRST_LOAD_CTES} SELECT * FROM dim_products"
DIM_DATE_SQL = f"WITH {FIRST_LOAD_CTES} SELECT * FROM dim_date"
FACT_ORDERS_SQL = f"WITH {FIRST_LOAD_CTES} SELECT * FROM fact"
STG_FACT_ORDERS_SQL = f"WITH {FIRST_LOAD_CTES} SELECT * FROM stg"

TOP_REVENUE_SQL = f"""WITH {FIRST_LOAD_CTES}
SELECT order_date, amount, CAST(row_number() OVER (ORDER BY amount DESC, order_id ASC) AS BIGINT) AS revenue_rank
FROM stg"""

MONTHLY_REVENUE_SQL = f"""WITH {FIRST_LOAD_CTES}
SELECT d.year, d.month, CAST(round(coalesce(sum(f.amount), 0), 2) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT f.customer_id) AS unique_customers, count(*) AS total_orders
FROM dim_date d LEFT JOIN fact f ON d.date = f.order_date
GROUP BY d.year, d.month ORDER BY d.year DESC, d.month DESC"""

DAILY_REVENUE_SQL = f"""WITH {FIRST_LOAD_CTES}
SELECT d.date, CAST(round(coalesce(sum(f.amount), 0), 2) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT f.customer_id) AS unique_customers, count(*) AS total_orders
FROM dim_date d LEFT JOIN fact f ON d.date = f.order_date
GROUP BY d.date"""

CUSTOMER_PROFIT_CTE = """customer_profit AS (
  SELECT c.customer_name, c.state, c.city, CAST(round(sum(f.profit), 2) AS DECIMAL(38,2)) AS total_profit,
         count(*) AS order_count
  FROM dim_customers c JOIN fact f ON c.customer_id = f.customer_id
  GROUP BY c.customer_id, c.customer_name, c.state, c.city)"""

PROFIT_ORDER_SQL = (
    "total_profit DESC NULLS FIRST, customer_name ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST"
)

TOP_CUSTOMERS_SQL = f"""WITH {FIRST_LOAD_CTES}, {CUSTOMER_PROFIT_CTE}
SELECT * FROM customer_profit ORDER BY {PROFIT_ORDER_SQL} LIMIT 10"""

CUSTOMER_PROFIT_RANKING_SQL = f"""WITH {FIRST_LOAD_CTES}, {CUSTOMER_PROFIT_CTE}
SELECT *, CAST(row_number() OVER (ORDER BY {PROFIT_ORDER_SQL}) AS BIGINT) AS profit_rank FROM customer_profit"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""WITH {FIRST_LOAD_CTES}
SELECT CAST(year(f.order_date) AS INT) AS year, CAST(month(f.order_date) AS INT) AS month, p.category,
       CAST(round(coalesce(sum(f.amount), 0), 2) AS DECIMAL(38,2)) AS revenue, count(*) AS lines,
       count(DISTINCT f.customer_id) AS customers
FROM fact f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY 1, 2, 3"""

ORDER_REVENUE_RANK_SQL = f"""WITH {FIRST_LOAD_CTES},
orders AS (SELECT order_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS order_amount, count(*) AS lines
           FROM fact WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT *, CAST(row_number() OVER (ORDER BY order_amount DESC, order_id ASC) AS BIGINT) AS order_rank FROM orders"""

NULL_MEASURES_SQL = f"""WITH {FIRST_LOAD_CTES}
SELECT count(*) AS null_rows, count(*) > 0 AS failed FROM fact
WHERE amount IS NULL OR profit IS NULL OR quantity IS NULL"""

DUPLICATE_RATE_SQL = f"""WITH {FIRST_LOAD_CTES},
c AS (SELECT count(*) AS total_rows, count(DISTINCT order_id) AS unique_orders FROM fact)
SELECT total_rows, unique_orders, total_rows - unique_orders AS duplicates,
       CASE WHEN total_rows > 0 THEN CAST(total_rows - unique_orders AS DOUBLE) / total_rows ELSE 0.0 END
         AS duplicate_rate,
       CASE WHEN total_rows > 0 THEN CAST(total_rows - unique_orders AS DOUBLE) / total_rows ELSE 0.0 END > 0.1 AS warn
FROM c"""

NULL_CUSTOMERS_SQL = f"""WITH {FIRST_LOAD_CTES}
SELECT count(*) AS null_names, count(*) > 50 AS warn FROM dim_customers WHERE customer_name IS NULL"""

NULL_PRODUCTS_SQL = f"""WITH {FIRST_LOAD_CTES}
SELECT count(*) AS null_products, count(*) > 0 AS failed FROM dim_products
WHERE category IS NULL OR sub_category IS NULL"""

ORPHAN_PRODUCTS_SQL = f"""WITH {FIRST_LOAD_CTES}
SELECT count(*) AS orphan_rows, count(*) > 0 AS failed
FROM fact f LEFT JOIN dim_products p ON f.product_id = p.product_id WHERE p.product_id IS NULL"""

MODEL_TESTS_SQL = f"""WITH {FIRST_LOAD_CTES},
t AS (
  SELECT 'unique_order_id' AS test_name,
         (SELECT count(*) FROM (SELECT order_id FROM stg WHERE order_id IS NOT NULL
                                GROUP BY order_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg
  UNION ALL SELECT 'not_null_order_date', count(*) FILTER (WHERE order_date IS NULL) FROM stg
  UNION ALL SELECT 'not_null_amount', count(*) FILTER (WHERE amount IS NULL) FROM stg
  UNION ALL SELECT 'not_null_profit', count(*) FILTER (WHERE profit IS NULL) FROM stg
  UNION ALL SELECT 'amount_positive', count(*) FILTER (WHERE NOT (amount > 0)) FROM stg
  UNION ALL SELECT 'profit_bound', count(*) FILTER (WHERE NOT (profit >= -amount * 2)) FROM stg)
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t"""


def _key_check(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS null_count, "
        f"count(*) - count(DISTINCT {column}) - count(*) FILTER (WHERE {column} IS NULL) AS duplicate_count "
        f"FROM {table if table != 'fact_orders' else 'fact'}"
    )


CHECK_KEYS_SQL = f"""WITH {FIRST_LOAD_CTES},
k AS ({_key_check('dim_customers', 'customer_id')}
  UNION ALL {_key_check('dim_products', 'product_id')}
  UNION ALL {_key_check('dim_date', 'date')}
  UNION ALL {_key_check('fact_orders', 'order_id')})
SELECT *, null_count = 0 AND duplicate_count = 0 AS passed FROM k"""


def _length_check(table: str, column: str, limit: int) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({limit} AS INT) AS max_length, "
        f"count(*) FILTER (WHERE length({column}) > {limit}) AS violations FROM {table}"
    )


CHECK_TYPE_BOUNDS_SQL = f"""WITH {FIRST_LOAD_CTES},
b AS ({_length_check('dim_customers', 'customer_name', 255)}
  UNION ALL {_length_check('dim_customers', 'state', 100)}
  UNION ALL {_length_check('dim_customers', 'city', 100)}
  UNION ALL {_length_check('dim_products', 'category', 100)}
  UNION ALL {_length_check('dim_products', 'sub_category', 100)})
SELECT *, violations = 0 AS passed FROM b"""

CHECK_FOREIGN_KEYS_SQL = f"""WITH {FIRST_LOAD_CTES},
pairs AS (SELECT k.customer_name, k.state, k.city, l.category, l.sub_category
          FROM kept k JOIN order_lines l ON k.order_id = l.order_id),
v AS (
  SELECT 'customer' AS reference, count(*) AS violations FROM pairs p
  WHERE p.customer_name IS NOT NULL AND p.state IS NOT NULL AND p.city IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM customer_keys c WHERE c.customer_name = p.customer_name
                    AND c.state = p.state AND c.city = p.city)
  UNION ALL
  SELECT 'product', count(*) FROM pairs p
  WHERE p.category IS NOT NULL AND p.sub_category IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM product_keys k WHERE k.category = p.category AND k.sub_category = p.sub_category))
SELECT reference, violations, violations = 0 AS passed FROM v"""

STAGING_REJECTS_SQL = f"""WITH {FIRST_LOAD_CTES},
r AS (SELECT CASE WHEN order_id IS NULL THEN 'null_order_id'
                  WHEN order_date IS NULL THEN 'null_order_date'
                  WHEN amount IS NULL OR amount <= 0 THEN 'amount_not_positive'
                  WHEN profit IS NULL OR profit < -2 * amount THEN 'profit_below_bound' END AS rule
      FROM fact)
SELECT rule, count(*) AS rejected_rows FROM r WHERE rule IS NOT NULL GROUP BY rule"""

ORPHAN_LINES_SQL = """
SELECT l.order_id, count(*) AS line_count, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(20,2)) AS amount_total
FROM order_lines l
WHERE l.order_id IS NULL OR l.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
GROUP BY l.order_id"""

HEADERS_WITHOUT_LINES_SQL = """
SELECT order_id, count(*) AS header_rows, min(landed_at) AS first_landed_at
FROM order_headers
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)
GROUP BY order_id"""

CONFLICTING_HEADERS_SQL = """
SELECT order_id, count(*) AS records,
       count(DISTINCT struct_pack(d := order_date, n := customer_name, s := state, c := city)) AS versions
FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

CURRENT_ORDER_HEADERS_SQL = """
SELECT order_id, order_date, customer_name, state, city, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC NULLS LAST,
    order_date ASC NULLS LAST, customer_name ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST) AS rn
  FROM order_headers WHERE order_id IS NOT NULL)
WHERE rn = 1"""

DEDUPE_HEADER_RECORDS_SQL = """
SELECT order_id, order_date, customer_name, state, city, count(*) AS copies, min(landed_at) AS first_landed_at
FROM order_headers GROUP BY order_id, order_date, customer_name, state, city"""

WATERMARK_HISTORY_SQL = f"""WITH {PARSED_HEADERS_CTE},
b AS (SELECT batch_id, max(last_load_date) AS last_load_date FROM load_tracker GROUP BY batch_id),
m AS (SELECT batch_id, last_load_date,
             coalesce(max(last_load_date) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                      TIMESTAMP '1900-01-01') AS previous_mark FROM b)
SELECT m.batch_id, m.last_load_date, m.previous_mark,
       (SELECT count(*) FROM parsed p WHERE CAST(p.order_date AS TIMESTAMP) > m.previous_mark
          AND CAST(p.order_date AS TIMESTAMP) <= m.last_load_date) AS window_rows
FROM m"""

LATE_ARRIVALS_SQL = f"""WITH {PARSED_HEADERS_CTE},
rows_ AS (SELECT CAST(landed_at AS DATE) AS landing_date, order_date AS d FROM parsed WHERE order_date IS NOT NULL),
days AS (SELECT landing_date, max(d) AS day_max, count(*) AS parsed_rows FROM rows_ GROUP BY landing_date),
marks AS (SELECT landing_date, parsed_rows,
  max(day_max) OVER (ORDER BY landing_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before,
  max(day_max) OVER (ORDER BY landing_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_seen FROM days)
SELECT m.landing_date, m.parsed_rows,
       (SELECT count(*) FROM rows_ r WHERE r.landing_date = m.landing_date AND r.d <= m.seen_before) AS late_rows,
       m.max_seen
FROM marks m"""

REPLAY_DAILY_LOADS_SQL = f"""WITH {PARSED_HEADERS_CTE},
h AS (SELECT order_id, CAST(landed_at AS DATE) AS landing_date, order_date AS d FROM parsed),
days AS (SELECT landing_date, count(*) AS headers_landed, max(d) AS day_max FROM h GROUP BY landing_date),
marks AS (SELECT landing_date, headers_landed,
  greatest(DATE '1900-01-01', coalesce(max(day_max) OVER (ORDER BY landing_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), DATE '1900-01-01')) AS mark_before,
  greatest(DATE '1900-01-01', coalesce(max(day_max) OVER (ORDER BY landing_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), DATE '1900-01-01')) AS watermark_after FROM days),
batch AS (SELECT h.* FROM h JOIN marks m USING (landing_date) WHERE h.d > m.mark_before)
SELECT m.landing_date, m.headers_landed,
  (SELECT count(*) FROM batch b WHERE b.landing_date = m.landing_date) AS headers_loaded,
  (SELECT count(*) FROM batch b JOIN order_lines l ON b.order_id = l.order_id
    WHERE b.landing_date = m.landing_date AND CAST(l.landed_at AS DATE) <= m.landing_date) AS lines_loaded,
  m.watermark_after
FROM marks m"""

FACT_SALES_TARGETS_SQL = f"""WITH {PARSED_HEADERS_CTE},
y AS (SELECT year(order_date) AS yr, count(*) AS n FROM parsed WHERE order_date IS NOT NULL GROUP BY 1),
modal AS (SELECT CAST(yr AS INT) AS yr FROM y ORDER BY n DESC, yr ASC LIMIT 1)
SELECT TRY_CAST(nullif(regexp_extract(month_label, '([0-9]+)', 1), '') AS INT) AS month,
       (SELECT yr FROM modal) AS year, category, target
FROM sales_targets"""

QUALITY_GATE_SQL = f"""WITH {FIRST_LOAD_CTES},
c AS (
  SELECT 'null_measures' AS check_name, 'fact_orders' AS table_name, 'critical' AS severity,
         CAST(count(*) FILTER (WHERE amount IS NULL OR profit IS NULL OR quantity IS NULL) AS DOUBLE) AS observed,
         0.0 AS threshold FROM fact
  UNION ALL
  SELECT 'duplicate_rate', 'fact_orders', 'warning',
         CASE WHEN count(*) > 0 THEN CAST(count(*) - count(DISTINCT order_id) AS DOUBLE) / count(*) ELSE 0.0 END,
         0.1 FROM fact
  UNION ALL
  SELECT 'null_customers', 'dim_customers', 'warning',
         CAST(count(*) FILTER (WHERE customer_name IS NULL) AS DOUBLE), 50.0 FROM dim_customers
  UNION ALL
  SELECT 'null_products', 'dim_products', 'critical',
         CAST(count(*) FILTER (WHERE category IS NULL OR sub_category IS NULL) AS DOUBLE), 0.0 FROM dim_products
  UNION ALL
  SELECT 'orphan_products', 'fact_orders', 'critical',
         CAST(count(*) FILTER (WHERE p.product_id IS NULL) AS DOUBLE), 0.0
  FROM fact f LEFT JOIN dim_products p ON f.product_id = p.product_id)
SELECT *, observed <= threshold AS passed,
       bool_and(observed <= threshold OR severity <> 'critical') OVER () AS gate_passed
FROM c"""

INGEST_ORDER_HEADERS_SQL = f"""
SELECT order_id, order_date AS order_date_text, {strict_date('order_date')} AS parsed_date,
       customer_name, state, city, landed_at,
       CASE WHEN order_id IS NULL THEN 'no_order_id'
            WHEN {strict_date('order_date')} IS NULL THEN 'bad_date' ELSE 'ok' END AS status
FROM order_headers"""

INGEST_ORDER_LINES_SQL = """
SELECT order_id, amount, profit, quantity, category, sub_category, landed_at,
       CASE WHEN order_id IS NULL THEN 'no_order_id'
            WHEN amount IS NULL OR profit IS NULL OR quantity IS NULL THEN 'null_measure' ELSE 'ok' END AS status
FROM order_lines"""

PRODUCT_SPELLING_VARIANTS_SQL = f"""
SELECT lower(regexp_replace(category, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g')) AS norm_category,
       lower(regexp_replace(sub_category, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g')) AS norm_sub_category,
       count(DISTINCT (category, sub_category)) AS spellings, count(*) AS lines
FROM order_lines WHERE category IS NOT NULL AND sub_category IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT (category, sub_category)) >= 2"""

BATCH_HEADERS_CTE = f"""{WATERMARK_CTE}, {PARSED_HEADERS_CTE},
batch AS (SELECT * FROM parsed WHERE CAST(order_date AS TIMESTAMP) > (SELECT w FROM wm))"""

UPSERT_CUSTOMER_DIM_SQL = f"""WITH {BATCH_HEADERS_CTE},
new AS (SELECT DISTINCT customer_name, state, city FROM batch b
        WHERE NOT EXISTS (SELECT 1 FROM customer_keys c WHERE c.customer_name IS NOT DISTINCT FROM b.customer_name
                          AND c.state IS NOT DISTINCT FROM b.state AND c.city IS NOT DISTINCT FROM b.city))
SELECT customer_id, customer_name, state, city, batch_id FROM customer_keys
UNION ALL
SELECT CAST((SELECT coalesce(max(customer_id), 0) FROM customer_keys)
            + row_number() OVER (ORDER BY customer_name NULLS FIRST, state NULLS FIRST, city NULLS FIRST) AS BIGINT),
       customer_name, state, city, CAST((SELECT b + 1 FROM wm) AS BIGINT)
FROM new"""

UPSERT_PRODUCT_DIM_SQL = f"""WITH {BATCH_HEADERS_CTE},
batch_lines AS (SELECT * FROM order_lines
                WHERE order_id IN (SELECT order_id FROM batch WHERE order_id IS NOT NULL)),
new AS (SELECT DISTINCT category, sub_category FROM batch_lines l
        WHERE NOT EXISTS (SELECT 1 FROM product_keys p WHERE p.category IS NOT DISTINCT FROM l.category
                          AND p.sub_category IS NOT DISTINCT FROM l.sub_category))
SELECT product_id, category, sub_category, batch_id FROM product_keys
UNION ALL
SELECT CAST((SELECT coalesce(max(product_id), 0) FROM product_keys)
            + row_number() OVER (ORDER BY category NULLS FIRST, sub_category NULLS FIRST) AS BIGINT),
       category, sub_category, CAST((SELECT b + 1 FROM wm) AS BIGINT)
FROM new"""

# One incremental load over the stored state: batch, new members, keyed fact.
def _load_ctes(batch_cte: str) -> str:
    return f"""{batch_cte},
batch_lines AS (SELECT * FROM order_lines
                WHERE order_id IN (SELECT order_id FROM batch WHERE order_id IS NOT NULL)),
new_customers AS (SELECT DISTINCT customer_name, state, city FROM batch b
        WHERE NOT EXISTS (SELECT 1 FROM customer_keys c WHERE c.customer_name IS NOT DISTINCT FROM b.customer_name
                          AND c.state IS NOT DISTINCT FROM b.state AND c.city IS NOT DISTINCT FROM b.city)),
new_products AS (SELECT DISTINCT category, sub_category FROM batch_lines l
        WHERE NOT EXISTS (SELECT 1 FROM product_keys p WHERE p.category IS NOT DISTINCT FROM l.category
                          AND p.sub_category IS NOT DISTINCT FROM l.sub_category)),
customers AS (
  SELECT min(customer_id) AS customer_id, customer_name, state, city FROM (
    SELECT customer_id, customer_name, state, city FROM customer_keys
    UNION ALL
    SELECT (SELECT coalesce(max(customer_id), 0) FROM customer_keys)
           + row_number() OVER (ORDER BY customer_name NULLS FIRST, state NULLS FIRST, city NULLS FIRST),
           customer_name, state, city FROM new_customers)
  GROUP BY customer_name, state, city),
products AS (
  SELECT min(product_id) AS product_id, category, sub_category FROM (
    SELECT product_id, category, sub_category FROM product_keys
    UNION ALL
    SELECT (SELECT coalesce(max(product_id), 0) FROM product_keys)
           + row_number() OVER (ORDER BY category NULLS FIRST, sub_category NULLS FIRST),
           category, sub_category FROM new_products)
  GROUP BY category, sub_category),
batch_fact AS (
  SELECT b.order_id, b.order_date, CAST(c.customer_id AS BIGINT) AS customer_id,
         CAST(p.product_id AS BIGINT) AS product_id, l.quantity, l.amount, l.profit
  FROM batch b JOIN order_lines l ON b.order_id = l.order_id
  JOIN customers c ON b.customer_name IS NOT DISTINCT FROM c.customer_name
    AND b.state IS NOT DISTINCT FROM c.state AND b.city IS NOT DISTINCT FROM c.city
  JOIN products p ON l.category IS NOT DISTINCT FROM p.category
    AND l.sub_category IS NOT DISTINCT FROM p.sub_category),
has_batch AS (SELECT count(*) > 0 AS yes FROM batch)"""


LOAD_CTES = _load_ctes(BATCH_HEADERS_CTE)
REBUILD_CTES = _load_ctes(
    f"""{WATERMARK_CTE}, {PARSED_HEADERS_CTE},
batch AS (SELECT * FROM parsed WHERE order_date IS NOT NULL)"""
)

RESOLVE_FACT_KEYS_SQL = f"WITH {LOAD_CTES} SELECT * FROM batch_fact"


def _load_counts(column: str) -> str:
    return f"""WITH {LOAD_CTES}
SELECT table_name, CAST(CASE WHEN (SELECT yes FROM has_batch) THEN n ELSE 0 END AS BIGINT) AS {column} FROM (
  SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM new_customers) AS n
  UNION ALL SELECT 'dim_products', (SELECT count(*) FROM new_products)
  UNION ALL SELECT 'dim_date', (SELECT count(DISTINCT order_date) FROM batch)
  UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM batch_fact)
  UNION ALL SELECT 'fact_sales_targets', (SELECT count(*) FROM sales_targets)
  UNION ALL SELECT 'load_tracker', 1)"""


ETL_BATCH_COUNTS_SQL = _load_counts("rows_written")
RESUMED_BATCH_COUNTS_SQL = _load_counts("rows_stored")

INITIAL_LOAD_COUNTS_SQL = f"""WITH {FIRST_LOAD_CTES},
has_batch AS (SELECT count(*) > 0 AS yes FROM kept)
SELECT table_name, CAST(CASE WHEN (SELECT yes FROM has_batch) THEN n ELSE 0 END AS BIGINT) AS rows_written FROM (
  SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS n
  UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
  UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
  UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact)
  UNION ALL SELECT 'fact_sales_targets', (SELECT count(*) FROM sales_targets)
  UNION ALL SELECT 'load_tracker', 1)"""

RERUN_COUNTS_SQL = """
SELECT table_name, CAST(0 AS BIGINT) AS rows_written
FROM (VALUES ('dim_customers'), ('dim_products'), ('dim_date'), ('fact_orders'), ('fact_sales_targets'),
             ('load_tracker')) t(table_name)"""

REBUILD_WITH_STORED_KEYS_SQL = f"WITH {REBUILD_CTES} SELECT * FROM batch_fact"

DAILY_RUN_SQL = f"""WITH {LOAD_CTES},
gate AS (
  SELECT NOT (SELECT yes FROM has_batch)
         OR ((SELECT count(*) FROM batch_fact WHERE amount IS NULL OR profit IS NULL OR quantity IS NULL) = 0
             AND (SELECT count(*) FROM products WHERE category IS NULL OR sub_category IS NULL) = 0) AS passed),
counts AS (
  SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM new_customers) AS n
  UNION ALL SELECT 'dim_products', (SELECT count(*) FROM new_products)
  UNION ALL SELECT 'dim_date', (SELECT count(DISTINCT order_date) FROM batch)
  UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM batch_fact)
  UNION ALL SELECT 'fact_sales_targets', (SELECT count(*) FROM sales_targets)
  UNION ALL SELECT 'load_tracker', 1)
SELECT table_name,
       CAST(CASE WHEN (SELECT yes FROM has_batch) AND (SELECT passed FROM gate) THEN n ELSE 0 END AS BIGINT)
         AS rows_committed,
       (SELECT passed FROM gate) AS gate_passed
FROM counts"""

CUSTOMER_NAME_VARIANTS_SQL = f"""
SELECT norm_name, state, city, count(DISTINCT customer_name) AS spellings, count(*) AS header_rows FROM (
  SELECT lower(regexp_replace(nfc_normalize(customer_name), '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g'))
           AS norm_name, customer_name, state, city
  FROM order_headers WHERE customer_name IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL)
GROUP BY norm_name, state, city HAVING count(DISTINCT customer_name) >= 2"""

STREAM_DEDUPE_HEADERS_SQL = """
SELECT order_id, order_date, customer_name, state, city, min(landed_at) AS landed_at
FROM order_headers GROUP BY order_id, order_date, customer_name, state, city"""

STREAM_QUALITY_COUNTERS_SQL = f"""
SELECT (SELECT count(*) FROM order_headers) AS header_rows,
       (SELECT count(*) FROM order_lines) AS line_rows,
       (SELECT count(*) FROM order_headers WHERE order_id IS NULL) AS headers_no_id,
       (SELECT count(*) FROM order_headers WHERE {strict_date('order_date')} IS NULL) AS headers_bad_date,
       (SELECT count(*) FROM order_lines WHERE amount IS NULL OR profit IS NULL OR quantity IS NULL)
         AS lines_null_measure,
       (SELECT count(*) FROM order_lines WHERE amount IS NULL OR amount <= 0 OR profit IS NULL
          OR profit < -2 * amount) AS lines_bad_business_rule"""

STREAM_NEW_CUSTOMERS_SQL = f"""WITH {PARSED_HEADERS_CTE}
SELECT customer_name, state, city, min(landed_at) AS first_landed_at, count(*) AS header_rows
FROM parsed p
WHERE order_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_keys c WHERE c.customer_name IS NOT DISTINCT FROM p.customer_name
                  AND c.state IS NOT DISTINCT FROM p.state AND c.city IS NOT DISTINCT FROM p.city)
GROUP BY customer_name, state, city"""

REFRESH_REPORTS_SQL = f"""WITH {FIRST_LOAD_CTES}, {CUSTOMER_PROFIT_CTE}
SELECT 'monthly_revenue_view' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT year, month FROM dim_date)) AS row_count,
       'Refreshed after ETL load' AS comment
UNION ALL
SELECT 'top_customers_view', least(10, (SELECT count(*) FROM customer_profit)), 'Refreshed after ETL load'"""

BUILD_MODELS_SQL = f"""WITH {FIRST_LOAD_CTES}
SELECT 'stg_fact_orders' AS model_name, 'table' AS kind, (SELECT count(*) FROM stg) AS row_count
UNION ALL SELECT 'top_revenue', 'view', (SELECT count(*) FROM stg)"""

MONTH_ABBREVIATIONS_SQL = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
MONTH_NAMES_SQL = (
    "['january','february','march','april','may','june','july','august','september','october','november','december']"
)


def _make_date(year: str, month: str, day: str) -> str:
    return f"CAST(try_strptime(printf('%04d-%02d-%02d', {year}, {month}, {day}), '%Y-%m-%d') AS DATE)"


def _century(two_digits: str) -> str:
    return f"(CASE WHEN CAST({two_digits} AS INT) < 69 THEN 2000 ELSE 1900 END + CAST({two_digits} AS INT))"


def blank_normalized(col: str) -> str:
    """SQL for blank handling: null, '' and 'nan' are missing; the rest loses surrounding white space."""
    return (
        f"(CASE WHEN {col} IS NULL OR {col} IN ('', 'nan') THEN NULL "
        f"ELSE regexp_replace({col}, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g') END)"
    )


def lenient_date(col: str) -> str:
    """SQL for the lenient order-date parser applied to ``col``."""
    c = blank_normalized(col)
    mon3 = f"list_position({MONTH_ABBREVIATIONS_SQL}, lower(substr({c}, 1, 3)))"
    return f"""coalesce(
  {strict_date(c)},
  CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END,
  CASE WHEN regexp_full_match({c}, '[A-Za-z]{{3}}-[0-9]{{2}}')
       THEN {_make_date(_century(f"substr({c}, 5, 2)"), mon3, '1')} END,
  CASE WHEN regexp_full_match({c}, '[A-Za-z]+-[0-9]{{2}}')
       THEN {_make_date(_century(f"right({c}, 2)"), f"list_position({MONTH_NAMES_SQL}, lower(split_part({c}, '-', 1)))", '1')} END,
  CASE WHEN regexp_full_match({c}, '[A-Za-z]{{3}} [0-9]{{4}}')
       THEN {_make_date(f"CAST(right({c}, 4) AS INT)", mon3, '1')} END,
  CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}')
       THEN {_make_date(f"CAST(split_part({c}, ' ', 3) AS INT)", f"list_position({MONTH_ABBREVIATIONS_SQL}, lower(split_part({c}, ' ', 2)))", f"CAST(split_part({c}, ' ', 1) AS INT)")} END,
  CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]{{1,9}})?)?')
       THEN CAST(try_strptime(left({c}, 10), '%Y-%m-%d') AS DATE) END)"""


def calendar_label(col: str) -> str:
    """SQL for the first day of the month a target label names, or null."""
    t = f"regexp_replace({col}, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g')"
    return f"""coalesce(
  CASE WHEN regexp_full_match({t}, '[A-Za-z]{{3}}-[0-9]{{2}}')
       THEN {_make_date(_century(f"substr({t}, 5, 2)"), f"list_position({MONTH_ABBREVIATIONS_SQL}, lower(substr({t}, 1, 3)))", '1')} END,
  CASE WHEN regexp_full_match({t}, '[A-Za-z]+-[0-9]{{2}}')
       THEN {_make_date(_century(f"right({t}, 2)"), f"list_position({MONTH_NAMES_SQL}, lower(split_part({t}, '-', 1)))", '1')} END,
  CASE WHEN regexp_full_match({t}, '[A-Za-z]{{3}} [0-9]{{4}}')
       THEN {_make_date(f"CAST(right({t}, 4) AS INT)", f"list_position({MONTH_ABBREVIATIONS_SQL}, lower(substr({t}, 1, 3)))", '1')} END,
  CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}')
       THEN {_make_date(f"CAST(left({t}, 4) AS INT)", f"CAST(right({t}, 2) AS INT)", '1')} END,
  CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{4}}')
       THEN {_make_date(f"CAST(right({t}, 4) AS INT)", f"CAST(left({t}, 2) AS INT)", '1')} END)"""


FIRST_NUMBER_SQL = "TRY_CAST(nullif(regexp_extract(month_label, '([0-9]+)', 1), '') AS INT)"

LENIENT_DATE_TEXTS_SQL = f"""
SELECT DISTINCT order_date AS order_date_text, {lenient_date('order_date')} AS order_date
FROM order_headers WHERE order_date IS NOT NULL"""

UNPARSED_DATES_SQL = f"""
SELECT order_date AS order_date_text, count(*) AS row_count, {lenient_date('order_date')} AS lenient_date
FROM order_headers WHERE {strict_date('order_date')} IS NULL GROUP BY order_date"""

LENIENT_FILL_CTES = f"""lenient AS (SELECT *, {lenient_date('order_date')} AS parsed FROM order_headers),
fill AS (SELECT coalesce((SELECT parsed FROM lenient WHERE parsed IS NOT NULL GROUP BY parsed
                          ORDER BY count(*) DESC, parsed ASC LIMIT 1), DATE '2018-01-01') AS d)"""

IMPUTE_MODE_DATE_SQL = f"""WITH {LENIENT_FILL_CTES}
SELECT order_id, order_date AS order_date_text, coalesce(parsed, (SELECT d FROM fill)) AS order_date,
       parsed IS NULL AS imputed
FROM lenient"""

BUILD_STAR_COUNTS_SQL = f"""WITH {LENIENT_FILL_CTES},
has_rows AS (SELECT count(*) > 0 AS yes FROM order_headers),
pairs AS (SELECT h.n * l.n AS n FROM
  (SELECT order_id, count(*) AS n FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id) h
  JOIN (SELECT order_id, count(*) AS n FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id) l
  USING (order_id))
SELECT table_name, CAST(CASE WHEN (SELECT yes FROM has_rows) THEN n ELSE 0 END AS BIGINT) AS row_count FROM (
  SELECT 'dim_customers' AS table_name,
         (SELECT count(*) FROM (SELECT DISTINCT customer_name, state, city FROM order_headers)) AS n
  UNION ALL SELECT 'dim_products', (SELECT count(*) FROM (SELECT DISTINCT category, sub_category FROM order_lines))
  UNION ALL SELECT 'dim_date', (SELECT count(DISTINCT coalesce(parsed, (SELECT d FROM fill))) FROM lenient)
  UNION ALL SELECT 'fact_orders', (SELECT coalesce(sum(n), 0) FROM pairs)
  UNION ALL SELECT 'fact_sales_targets', (SELECT count(*) FROM sales_targets))"""

TARGET_LABEL_PARSE_SQL = f"""
SELECT month_label, {FIRST_NUMBER_SQL} AS first_number,
       CAST(year({calendar_label('month_label')}) AS INT) AS cal_year,
       CAST(month({calendar_label('month_label')}) AS INT) AS cal_month, count(*) AS row_count
FROM sales_targets GROUP BY month_label"""

FACT_SALES_TARGETS_CALENDAR_SQL = f"""WITH {PARSED_HEADERS_CTE},
y AS (SELECT year(order_date) AS yr, count(*) AS n FROM parsed WHERE order_date IS NOT NULL GROUP BY 1),
modal AS (SELECT CAST(yr AS INT) AS yr FROM y ORDER BY n DESC, yr ASC LIMIT 1),
t AS (SELECT *, {calendar_label('month_label')} AS cal, {FIRST_NUMBER_SQL} AS fn FROM sales_targets)
SELECT CAST(CASE WHEN cal IS NOT NULL THEN year(cal) WHEN fn IS NOT NULL THEN (SELECT yr FROM modal) END AS INT) AS year,
       CAST(coalesce(month(cal), fn) AS INT) AS month, category, target
FROM t"""

TRANSFORM_STAR_SQL = f"""WITH {LENIENT_FILL_CTES},
headers AS (SELECT *, coalesce(parsed, (SELECT d FROM fill)) AS filled FROM lenient),
customers AS (
  SELECT row_number() OVER (ORDER BY customer_name NULLS FIRST, state NULLS FIRST, city NULLS FIRST) AS customer_id, *
  FROM (SELECT DISTINCT customer_name, state, city FROM headers)),
products AS (
  SELECT row_number() OVER (ORDER BY category NULLS FIRST, sub_category NULLS FIRST) AS product_id, *
  FROM (SELECT DISTINCT category, sub_category FROM order_lines))
SELECT h.order_id, h.filled AS order_date, year(h.filled) AS year, month(h.filled) AS month,
  c.customer_id, c.customer_name, c.state, c.city, p.product_id, p.category, p.sub_category, l.quantity, l.amount, l.profit
FROM headers h JOIN order_lines l USING (order_id)
JOIN customers c ON (h.customer_name, h.state, h.city) IS NOT DISTINCT FROM (c.customer_name, c.state, c.city)
JOIN products p ON (l.category, l.sub_category) IS NOT DISTINCT FROM (p.category, p.sub_category)"""

NATURAL_FACT_CTE = """by_key AS (
  SELECT k.order_id, k.order_date, k.customer_name, k.state, k.city, l.category, l.sub_category,
    l.quantity, l.amount, l.profit, k.landed_at AS header_at, l.landed_at AS line_at
  FROM kept k JOIN order_lines l USING (order_id))"""
NATURAL_FACT_SQL = f"""WITH {FIRST_LOAD_CTES}, {NATURAL_FACT_CTE}
SELECT * EXCLUDE (header_at, line_at) FROM by_key"""
LINES_NEAR_HEADERS_SQL = f"""{NATURAL_FACT_SQL}
WHERE line_at BETWEEN header_at - INTERVAL 720 HOURS AND header_at + INTERVAL 4800 HOURS"""

MISSED_LINES_SQL = f"""WITH {FIRST_LOAD_CTES},
days AS (SELECT CAST(landed_at AS DATE) AS day, max(order_date) AS latest FROM parsed GROUP BY 1),
marks AS (
  SELECT day, greatest(DATE '1900-01-01', coalesce(max(latest) OVER (
    ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), DATE '1900-01-01')) AS mark
  FROM days),
fates AS (
  SELECT k.order_id, k.order_date, c.customer_id, p.product_id, l.quantity, l.amount, l.profit,
    CASE WHEN k.order_date <= m.mark THEN 'late_order'
         WHEN CAST(l.landed_at AS DATE) > CAST(k.landed_at AS DATE) THEN 'late_line' END AS reason
  FROM kept k JOIN marks m ON m.day = CAST(k.landed_at AS DATE)
  JOIN order_lines l USING (order_id)
  JOIN dim_customers c ON (k.customer_name, k.state, k.city) IS NOT DISTINCT FROM (c.customer_name, c.state, c.city)
  JOIN dim_products p ON (l.category, l.sub_category) IS NOT DISTINCT FROM (p.category, p.sub_category))
SELECT * FROM fates WHERE reason IS NOT NULL"""

MONTH_FOLDERS_SQL = f"""WITH {FIRST_LOAD_CTES}, {WATERMARK_CTE}
SELECT year(order_date) AS year, month(order_date) AS month, count(*) AS lines,
  coalesce(sum(amount), 0) AS revenue, bool_or(order_date > (SELECT w FROM wm)) AS replaced
FROM fact GROUP BY ALL"""

LIVE_RANKING_SQL = f"""WITH {FIRST_LOAD_CTES}, {WATERMARK_CTE},
early AS (
  SELECT * FROM fact WHERE order_date <= (SELECT w FROM wm) AND amount > 0 AND profit >= -2 * amount
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date, amount DESC, profit DESC) = 1)
SELECT 'before' AS load_state, order_date, amount, row_number() OVER (ORDER BY amount DESC, order_id) AS revenue_rank
FROM early
UNION ALL
SELECT 'after', order_date, amount, row_number() OVER (ORDER BY amount DESC, order_id) FROM stg"""

MERGED_CUSTOMERS_SQL = f"""WITH {FIRST_LOAD_CTES},
merges AS (
  SELECT customer_id, CASE WHEN customer_name IS NULL OR state IS NULL OR city IS NULL THEN customer_id
    ELSE min(customer_id) OVER (PARTITION BY state, city, lower(regexp_replace(
      nfc_normalize(customer_name), '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g'))) END AS kept_id
  FROM dim_customers),
sizes AS (SELECT kept_id, count(*) AS members FROM merges GROUP BY 1),
sales AS (
  SELECT kept_id, count(*) AS lines, sum(profit) AS total_profit FROM fact JOIN merges USING (customer_id) GROUP BY 1)
SELECT d.customer_id, customer_name, state, city, members, coalesce(lines, 0) AS lines, total_profit
FROM sizes JOIN dim_customers d ON d.customer_id = kept_id LEFT JOIN sales USING (kept_id)"""

CUSTOMER_RETENTION_SQL = f"""WITH {FIRST_LOAD_CTES},
monthly AS (SELECT customer_id, date_trunc('month', order_date) AS month, sum(amount) AS revenue FROM fact GROUP BY ALL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM monthly GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT CAST(cohort_month AS DATE) AS cohort_month, datediff('month', cohort_month, month) AS months_since, cohort_size,
  count(*) AS active_customers, coalesce(sum(revenue), 0) AS revenue
FROM monthly JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {FIRST_LOAD_CTES},
items AS (SELECT DISTINCT order_id, product_id FROM fact),
sizes AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
pairs AS (
  SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT a AS product_a, x.category AS category_a, x.sub_category AS sub_category_a,
  b AS product_b, y.category AS category_b, y.sub_category AS sub_category_b,
  s.n AS orders_a, t.n AS orders_b, p.n AS orders_both,
  p.n * (SELECT count(DISTINCT order_id) FROM fact) / (CAST(s.n AS DOUBLE) * t.n) AS lift
FROM pairs p JOIN dim_products x ON x.product_id = a JOIN dim_products y ON y.product_id = b
JOIN sizes s ON s.product_id = a JOIN sizes t ON t.product_id = b"""
