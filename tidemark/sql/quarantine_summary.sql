-- Rejects per entity and reason with the reason's share of the entity's deduplicated rows.
WITH ctx AS (
    SELECT started_at AS as_of, batch_id FROM load_runs ORDER BY run_id DESC LIMIT 1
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
prod AS (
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
labelled_customers AS (
    SELECT customer_id,
        CASE WHEN customer_id IS NULL THEN 'missing_customer_id'
             WHEN signup_date IS NULL THEN 'unparseable_signup_date' END AS reason
    FROM (
        SELECT *, CASE WHEN customer_id IS NULL THEN 1 ELSE row_number() OVER (
            PARTITION BY customer_id
            ORDER BY source_updated_at DESC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
                     email ASC NULLS FIRST, country ASC NULLS FIRST, signup_date ASC NULLS FIRST) END AS rn
        FROM cust
    ) WHERE rn = 1
),
labelled_products AS (
    SELECT product_id,
        CASE WHEN product_id IS NULL THEN 'missing_product_id'
             WHEN product_name IS NULL OR trim(product_name) = '' THEN 'missing_product_name'
             WHEN unit_price IS NULL THEN 'missing_unit_price'
             WHEN unit_price <= 0 THEN 'non_positive_unit_price' END AS reason
    FROM (
        SELECT *, CASE WHEN product_id IS NULL THEN 1 ELSE row_number() OVER (
            PARTITION BY product_id
            ORDER BY source_updated_at DESC NULLS FIRST, product_name ASC NULLS FIRST,
                     category ASC NULLS FIRST, unit_price ASC NULLS FIRST) END AS rn
        FROM prod
    ) WHERE rn = 1
),
labelled_orders AS (
    SELECT p.order_id,
        CASE WHEN p.order_id IS NULL THEN 'missing_order_id'
             WHEN p.order_ts IS NULL THEN 'unparseable_order_ts'
             WHEN p.payload IS NULL THEN 'malformed_json_payload'
             WHEN CAST(p.order_ts AS DATE) > CAST(ctx.as_of AS DATE) + 1 THEN 'future_dated_order'
             WHEN p.customer_id IS NULL OR p.customer_id NOT IN (SELECT customer_id FROM accepted_customers) THEN 'unknown_customer'
        END AS reason
    FROM (
        SELECT * FROM parsed
        UNION ALL
        SELECT *, 1 AS rn,
            CASE WHEN payload_text IS NOT NULL AND json_valid(payload_text)
                  AND (json_type(payload_text) <> 'OBJECT'
                       OR len(json_keys(payload_text)) = len(list_distinct(json_keys(payload_text))))
                 THEN payload_text END AS payload
        FROM bronze WHERE order_id IS NULL
    ) p CROSS JOIN ctx
),
labelled_items AS (
    SELECT order_id, line_number,
        CASE WHEN product_id IS NULL THEN 'missing_product_id'
             WHEN quantity IS NULL THEN 'missing_quantity'
             WHEN quantity <= 0 THEN 'non_positive_quantity'
             WHEN product_id NOT IN (SELECT product_id FROM accepted_products) THEN 'unknown_or_unpriced_product' END AS reason
    FROM typed_lines
),
quarantine AS (
    SELECT 'customer' AS entity, 'int_customers_cleaned' AS rejected_by_model,
           coalesce(CAST(customer_id AS VARCHAR), '<null key>') AS record_key, reason FROM labelled_customers WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'product', 'int_products_cleaned', coalesce(CAST(product_id AS VARCHAR), '<null key>'), reason
    FROM labelled_products WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'order', 'int_orders_cleaned', coalesce(CAST(order_id AS VARCHAR), '<null key>'), reason
    FROM labelled_orders WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'order_item', 'int_order_items_cleaned', CAST(order_id AS VARCHAR) || '-' || CAST(line_number AS VARCHAR), reason
    FROM labelled_items WHERE reason IS NOT NULL
),
entity_rows AS (
    SELECT 'customer' AS entity, count(*) AS n FROM labelled_customers
    UNION ALL SELECT 'product', count(*) FROM labelled_products
    UNION ALL SELECT 'order', count(*) FROM labelled_orders
    UNION ALL SELECT 'order_item', count(*) FROM labelled_items
)
SELECT q.entity, q.reason AS dq_failure_reason, count(*) AS rejected_rows, e.n AS entity_rows,
       CAST(CAST((2 * 10000 * count(*) + e.n) // (2 * e.n) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) AS pct_of_entity
FROM quarantine q JOIN entity_rows e ON e.entity = q.entity
GROUP BY q.entity, q.reason, e.n
