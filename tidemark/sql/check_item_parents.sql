-- Accepted order lines whose order or product is missing from its accepted parent table.
WITH orders AS (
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
    )
    SELECT
        order_id,
        customer_id,
        order_ts,
        CAST(order_ts AS DATE) AS order_date,
        CASE WHEN lower(trim(json_extract_string(payload, '$.channel'))) IN ('web', 'app', 'store')
             THEN lower(trim(json_extract_string(payload, '$.channel'))) ELSE 'other' END AS order_channel,
        lower(trim(json_extract_string(payload, '$.device'))) AS order_device,
        coalesce(lower(trim(json_extract_string(payload, '$.promo.applied'))) IN ('true', 't', 'yes', 'y', '1'), false)
            AND nullif(trim(json_extract_string(payload, '$.promo.code')), '') IS NOT NULL AS promo_applied,
        nullif(trim(json_extract_string(payload, '$.promo.code')), '') AS promo_code,
        CAST(CASE WHEN json_type(payload, '$.items') = 'ARRAY' THEN json_array_length(payload, '$.items') ELSE 0 END AS INTEGER)
            AS payload_item_count
    FROM accepted_orders
),
lines AS (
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
    )
    SELECT order_id, line_number, product_id, quantity, order_ts
    FROM typed_lines
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND quantity > 0
      AND product_id IN (SELECT product_id FROM accepted_products)
),
products AS (
    WITH bronze AS (
        SELECT
            CASE WHEN regexp_matches(trim(product_id), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                 THEN TRY_CAST(TRY_CAST(trim(product_id) AS DECIMAL(38,0)) AS BIGINT) END AS product_id,
            product_name, category,
            CASE WHEN regexp_matches(trim(unit_price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                 THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END AS unit_price,
            CASE WHEN regexp_matches(updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?$')
                 THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS source_updated_at
        FROM raw_products
    ),
    latest AS (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY source_updated_at DESC NULLS FIRST, product_name ASC NULLS FIRST,
                     category ASC NULLS FIRST, unit_price ASC NULLS FIRST
        ) AS rn
        FROM bronze
        WHERE product_id IS NOT NULL
    )
    SELECT product_id,
        trim(product_name) AS product_name,
        coalesce(nullif(trim(category), ''), 'Uncategorized') AS category,
        unit_price,
        source_updated_at
    FROM latest
    WHERE rn = 1
      AND product_name IS NOT NULL AND trim(product_name) <> ''
      AND unit_price IS NOT NULL AND unit_price > 0
)
SELECT 'order_id' AS relation, order_id, line_number, order_id AS key_value FROM lines
WHERE order_id NOT IN (SELECT order_id FROM orders)
UNION ALL
SELECT 'product_id', order_id, line_number, product_id FROM lines
WHERE product_id NOT IN (SELECT product_id FROM products)
