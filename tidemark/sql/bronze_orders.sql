-- Full refresh of bronze orders: one row per distinct (order_id, order_ts, payload) hash.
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
