-- Distinct customers per order date and channel (the sketch is exact at this size).
WITH ctx AS (
    SELECT started_at AS as_of FROM load_runs ORDER BY run_id DESC LIMIT 1
),
cust AS (
    SELECT
        CASE WHEN regexp_matches(trim(customer_id), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN TRY_CAST(TRY_CAST(trim(customer_id) AS DECIMAL(38,0)) AS BIGINT) END AS customer_id,
        first_name, last_name, email, country,
        CASE WHEN regexp_matches(signup_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(signup_date AS DATE)
             WHEN regexp_matches(signup_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN CAST(TRY_CAST(signup_date AS TIMESTAMP) AS DATE) END AS signup_date,
        CASE WHEN regexp_matches(updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?$')
             THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS source_updated_at
    FROM raw_customers
),
accepted_customers AS (
    SELECT customer_id FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY source_updated_at DESC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
                     email ASC NULLS FIRST, country ASC NULLS FIRST, signup_date ASC NULLS FIRST
        ) AS rn
        FROM cust WHERE customer_id IS NOT NULL
    ) WHERE rn = 1 AND signup_date IS NOT NULL
),
accepted_products AS (
    SELECT product_id FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY source_updated_at DESC NULLS FIRST, product_name ASC NULLS FIRST,
                     category ASC NULLS FIRST, unit_price ASC NULLS FIRST
        ) AS rn
        FROM (
            SELECT
                CASE WHEN regexp_matches(trim(product_id), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                     THEN TRY_CAST(TRY_CAST(trim(product_id) AS DECIMAL(38,0)) AS BIGINT) END AS product_id,
                product_name, category,
                CASE WHEN regexp_matches(trim(unit_price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                     THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END AS unit_price,
                CASE WHEN regexp_matches(updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?$')
                     THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS source_updated_at
            FROM raw_products
        ) WHERE product_id IS NOT NULL
    ) WHERE rn = 1 AND product_name IS NOT NULL AND trim(product_name) <> ''
        AND unit_price IS NOT NULL AND unit_price > 0
),
typed AS (
    SELECT
        CASE WHEN regexp_matches(trim(order_id), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN TRY_CAST(TRY_CAST(trim(order_id) AS DECIMAL(38,0)) AS BIGINT) END AS order_id,
        CASE WHEN regexp_matches(trim(customer_id), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN TRY_CAST(TRY_CAST(trim(customer_id) AS DECIMAL(38,0)) AS BIGINT) END AS customer_id,
        CASE WHEN regexp_matches(order_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?$')
             THEN TRY_CAST(replace(order_ts, 'T', ' ') AS TIMESTAMP) END AS order_ts,
        payload AS payload_text, customer_id AS customer_text, store_code, _ingested_at
    FROM raw_orders
),
bronze AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, order_ts, payload_text
            ORDER BY _ingested_at ASC NULLS FIRST, customer_text ASC NULLS FIRST, store_code ASC NULLS FIRST
        ) AS copy_rank
        FROM typed
    ) WHERE copy_rank = 1
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id ORDER BY order_ts DESC NULLS FIRST, payload_text ASC NULLS FIRST
        ) AS rn
        FROM bronze WHERE order_id IS NOT NULL
    ) WHERE rn = 1
),
parsed AS (
    SELECT *,
        CASE WHEN payload_text IS NOT NULL AND json_valid(payload_text)
              AND (json_type(payload_text) <> 'OBJECT'
                   OR len(json_keys(payload_text)) = len(list_distinct(json_keys(payload_text))))
             THEN payload_text END AS payload
    FROM latest
),
accepted_orders AS (
    SELECT p.*
    FROM parsed p CROSS JOIN ctx
    WHERE p.order_ts IS NOT NULL
      AND p.payload IS NOT NULL
      AND CAST(p.order_ts AS DATE) <= CAST(ctx.as_of AS DATE) + 1
      AND p.customer_id IN (SELECT customer_id FROM accepted_customers)
),
lines AS (
    SELECT o.order_id, o.order_ts, CAST(t.i AS INTEGER) AS line_number,
        json_extract_string(o.payload, '$.items[' || t.i || '].product_id') AS product_text,
        json_extract_string(o.payload, '$.items[' || t.i || '].qty') AS qty_text
    FROM accepted_orders o,
         range(CAST(CASE WHEN json_type(o.payload, '$.items') = 'ARRAY' THEN json_array_length(o.payload, '$.items') ELSE 0 END AS BIGINT)) t(i)
),
typed_lines AS (
    SELECT order_id, line_number, order_ts,
        CASE WHEN regexp_matches(trim(product_text), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN TRY_CAST(TRY_CAST(trim(product_text) AS DECIMAL(38,0)) AS BIGINT) END AS product_id,
        CASE WHEN regexp_matches(trim(qty_text), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN TRY_CAST(TRY_CAST(trim(qty_text) AS DECIMAL(38,0)) AS BIGINT) END AS quantity
    FROM lines
),
runs AS (
    SELECT started_at, row_number() OVER (ORDER BY run_id) AS run_no
    FROM load_runs WHERE outcome <> 'aborted'
),
catalog AS (
    SELECT
        CASE WHEN regexp_matches(trim(product_id), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN TRY_CAST(TRY_CAST(trim(product_id) AS DECIMAL(38,0)) AS BIGINT) END AS product_id,
        product_name, category,
        CASE WHEN regexp_matches(trim(unit_price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END AS unit_price,
        CASE WHEN regexp_matches(updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?$')
             THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS source_updated_at,
        _ingested_at
    FROM raw_products
),
-- The product each run would keep: deduplicate the rows landed by the run's start.
kept_per_run AS (
    SELECT * FROM (
        SELECT r.run_no, r.started_at, c.*, row_number() OVER (
            PARTITION BY r.run_no, c.product_id
            ORDER BY c.source_updated_at DESC NULLS FIRST, c.product_name ASC NULLS FIRST,
                     c.category ASC NULLS FIRST, c.unit_price ASC NULLS FIRST
        ) AS rn
        FROM runs r JOIN catalog c ON c._ingested_at <= r.started_at
        WHERE c.product_id IS NOT NULL
    ) WHERE rn = 1
),
state_per_run AS (
    SELECT run_no, started_at, product_id,
        trim(product_name) AS product_name,
        coalesce(nullif(trim(category), ''), 'Uncategorized') AS category,
        unit_price,
        (product_name IS NOT NULL AND trim(product_name) <> '' AND unit_price IS NOT NULL AND unit_price > 0) AS accepted
    FROM kept_per_run
),
-- Every run and product, absent products counting as not accepted.
grid AS (
    SELECT r.run_no, r.started_at, p.product_id, s.product_name, s.category, s.unit_price,
           coalesce(s.accepted, false) AS accepted
    FROM runs r
    CROSS JOIN (SELECT DISTINCT product_id FROM state_per_run) p
    LEFT JOIN state_per_run s ON s.run_no = r.run_no AND s.product_id = p.product_id
),
changes AS (
    SELECT *,
        accepted AND NOT (
            coalesce(lag(accepted) OVER w, false)
            AND product_name IS NOT DISTINCT FROM lag(product_name) OVER w
            AND category IS NOT DISTINCT FROM lag(category) OVER w
            AND unit_price IS NOT DISTINCT FROM lag(unit_price) OVER w
        ) AS opens,
        accepted IS DISTINCT FROM coalesce(lag(accepted) OVER w, false)
            OR (accepted AND NOT (
                product_name IS NOT DISTINCT FROM lag(product_name) OVER w
                AND category IS NOT DISTINCT FROM lag(category) OVER w
                AND unit_price IS NOT DISTINCT FROM lag(unit_price) OVER w)) AS changes_state
    FROM grid
    WINDOW w AS (PARTITION BY product_id ORDER BY run_no)
),
versions AS (
    SELECT product_id, product_name, category, unit_price, opens, started_at AS valid_from,
           lead(started_at) OVER (PARTITION BY product_id ORDER BY run_no) AS valid_to
    FROM changes WHERE changes_state
),
dim_products AS (
    SELECT product_id, category, unit_price,
        md5(CAST(product_id AS VARCHAR) || '-' || strftime(
            CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY product_id) THEN TIMESTAMP '1900-01-01 00:00:00'
                 ELSE valid_from END, '%Y-%m-%d %H:%M:%S.%f')) AS product_key,
        CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY product_id) THEN TIMESTAMP '1900-01-01 00:00:00'
             ELSE valid_from END AS valid_from,
        coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to
    FROM versions WHERE opens
),
order_attributes AS (
    SELECT order_id, customer_id, CAST(order_ts AS DATE) AS order_date,
        lower(trim(json_extract_string(payload, '$.device'))) AS order_device,
        nullif(trim(json_extract_string(payload, '$.promo.code')), '') AS promo_code,
        CASE WHEN lower(trim(json_extract_string(payload, '$.channel'))) IN ('web', 'app', 'store')
             THEN lower(trim(json_extract_string(payload, '$.channel'))) ELSE 'other' END AS order_channel,
        coalesce(lower(trim(json_extract_string(payload, '$.promo.applied'))) IN ('true', 't', 'yes', 'y', '1'), false)
            AND nullif(trim(json_extract_string(payload, '$.promo.code')), '') IS NOT NULL AS promo_applied
    FROM accepted_orders
),
fact AS (
    SELECT md5(CAST(l.order_id AS VARCHAR) || '-' || CAST(l.line_number AS VARCHAR)) AS order_item_key,
           l.order_id, l.line_number, md5(CAST(o.customer_id AS VARCHAR)) AS customer_key, p.product_key,
           o.customer_id, l.product_id, o.order_date, l.order_ts, o.order_channel, o.order_device,
           o.promo_applied, o.promo_code, p.category AS product_category, l.quantity, p.unit_price,
           CAST(round(l.quantity * p.unit_price, 2) AS DECIMAL(18,2)) AS line_amount
    FROM typed_lines l
    JOIN order_attributes o ON o.order_id = l.order_id
    JOIN accepted_customers c ON c.customer_id = o.customer_id
    JOIN dim_products p ON p.product_id = l.product_id AND p.valid_from <= l.order_ts AND l.order_ts < p.valid_to
    WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL AND l.quantity > 0
      AND l.product_id IN (SELECT product_id FROM accepted_products)
)
SELECT order_date, order_channel, count(DISTINCT customer_id) AS est_customers
FROM fact GROUP BY 1, 2
