-- The twelve bronze checks run together: failures and status per check.
WITH bc AS (
    WITH ctx AS (
        SELECT started_at AS as_of, batch_id FROM load_runs ORDER BY run_id DESC LIMIT 1
    ),
    typed AS (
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
    )
    SELECT
        t.*,
        md5(coalesce(CAST(t.customer_id AS VARCHAR), '_tidemark_null_') || '-' ||
            coalesce(strftime(t.source_updated_at, '%Y-%m-%d %H:%M:%S.%f'), '_tidemark_null_')) AS _record_hash,
        'ops_seed_extract' AS _source_system,
        ctx.as_of AS _loaded_at,
        ctx.batch_id AS _batch_id
    FROM typed t CROSS JOIN ctx
),
bp AS (
    WITH ctx AS (
        SELECT started_at AS as_of, batch_id FROM load_runs ORDER BY run_id DESC LIMIT 1
    ),
    typed AS (
        SELECT
            CASE WHEN regexp_matches(trim(product_id), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                 THEN TRY_CAST(TRY_CAST(trim(product_id) AS DECIMAL(38,0)) AS BIGINT) END AS product_id,
            product_name, category,
            CASE WHEN regexp_matches(trim(unit_price), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                 THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END AS unit_price,
            CASE WHEN regexp_matches(updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?$')
                 THEN TRY_CAST(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS source_updated_at
        FROM raw_products
    )
    SELECT
        t.*,
        md5(coalesce(CAST(t.product_id AS VARCHAR), '_tidemark_null_') || '-' ||
            coalesce(strftime(t.source_updated_at, '%Y-%m-%d %H:%M:%S.%f'), '_tidemark_null_')) AS _record_hash,
        'ops_seed_extract' AS _source_system,
        ctx.as_of AS _loaded_at,
        ctx.batch_id AS _batch_id
    FROM typed t CROSS JOIN ctx
),
bo AS (
    WITH ctx AS (
        SELECT started_at AS as_of, batch_id FROM load_runs ORDER BY run_id DESC LIMIT 1
    ),
    typed AS (
        SELECT
            CASE WHEN regexp_matches(trim(order_id), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                 THEN TRY_CAST(TRY_CAST(trim(order_id) AS DECIMAL(38,0)) AS BIGINT) END AS order_id,
            CASE WHEN regexp_matches(trim(customer_id), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                 THEN TRY_CAST(TRY_CAST(trim(customer_id) AS DECIMAL(38,0)) AS BIGINT) END AS customer_id,
            CASE WHEN regexp_matches(order_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?$')
                 THEN TRY_CAST(replace(order_ts, 'T', ' ') AS TIMESTAMP) END AS order_ts,
            payload AS payload_text,
            store_code,
            customer_id AS customer_text,
            _ingested_at
        FROM raw_orders
    ),
    hashed AS (
        SELECT *,
            md5(coalesce(CAST(order_id AS VARCHAR), '_tidemark_null_') || '-' ||
                coalesce(strftime(order_ts, '%Y-%m-%d %H:%M:%S.%f'), '_tidemark_null_') || '-' ||
                coalesce(payload_text, '_tidemark_null_')) AS _record_hash
        FROM typed
    ),
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY _record_hash
            ORDER BY _ingested_at ASC NULLS FIRST, customer_text ASC NULLS FIRST, store_code ASC NULLS FIRST
        ) AS rn
        FROM hashed
    )
    SELECT order_id, customer_id, order_ts, payload_text, store_code, _record_hash,
           'ops_seed_extract' AS _source_system, ctx.as_of AS _loaded_at, ctx.batch_id AS _batch_id
    FROM ranked CROSS JOIN ctx
    WHERE rn = 1
),
results AS (
    SELECT 'bronze_customers' AS table_name, 'not_null' AS check_name, 'customer_id' AS column_name, 'warn' AS severity,
           count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM bc
    UNION ALL SELECT 'bronze_customers', 'not_null', 'signup_date', 'warn', count(*) FILTER (WHERE signup_date IS NULL) FROM bc
    UNION ALL SELECT 'bronze_customers', 'valid_email', 'email', 'warn', count(*) FILTER (WHERE email IS NOT NULL
           AND NOT coalesce(regexp_matches(trim(email), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false)) FROM bc
    UNION ALL SELECT 'bronze_products', 'not_null', 'product_id', 'warn', count(*) FILTER (WHERE product_id IS NULL) FROM bp
    UNION ALL SELECT 'bronze_products', 'not_null', 'unit_price', 'warn', count(*) FILTER (WHERE unit_price IS NULL) FROM bp
    UNION ALL SELECT 'bronze_products', 'not_negative', 'unit_price', 'warn',
           (SELECT count(DISTINCT unit_price) FROM bp WHERE unit_price < 0)
    UNION ALL SELECT 'bronze_orders', 'not_null', 'order_id', 'warn', count(*) FILTER (WHERE order_id IS NULL) FROM bo
    UNION ALL SELECT 'bronze_orders', 'not_null', 'order_ts', 'warn', count(*) FILTER (WHERE order_ts IS NULL) FROM bo
    UNION ALL SELECT 'bronze_orders', 'not_null', 'payload_text', 'warn', count(*) FILTER (WHERE payload_text IS NULL) FROM bo
    UNION ALL SELECT 'bronze_orders', 'not_in_future', 'order_ts', 'warn',
           count(*) FILTER (WHERE order_ts > (SELECT started_at FROM load_runs ORDER BY run_id DESC LIMIT 1) + INTERVAL 1 DAY) FROM bo
    UNION ALL SELECT 'bronze_orders', 'not_null', '_record_hash', 'error', count(*) FILTER (WHERE _record_hash IS NULL) FROM bo
    UNION ALL SELECT 'bronze_orders', 'unique', '_record_hash', 'error',
           (SELECT count(*) FROM (SELECT _record_hash FROM bo WHERE _record_hash IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
SELECT table_name, check_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM results
