-- Orders held in more than one bronze version, with how the versions differ.
WITH typed AS (
    SELECT
        CASE WHEN regexp_matches(trim(order_id), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN TRY_CAST(TRY_CAST(trim(order_id) AS DECIMAL(38,0)) AS BIGINT) END AS order_id,
        CASE WHEN regexp_matches(order_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?$')
             THEN TRY_CAST(replace(order_ts, 'T', ' ') AS TIMESTAMP) END AS order_ts,
        payload AS payload_text,
        _ingested_at
    FROM raw_orders
),
bronze AS (
    SELECT DISTINCT order_id, order_ts, payload_text FROM typed
)
SELECT b.order_id, b.versions, b.distinct_payloads, b.min_order_ts, b.max_order_ts,
       a.first_ingested_at, a.last_ingested_at
FROM (
    SELECT order_id, count(*) AS versions, count(DISTINCT payload_text) AS distinct_payloads,
           min(order_ts) AS min_order_ts, max(order_ts) AS max_order_ts
    FROM bronze WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
) b
LEFT JOIN (
    SELECT order_id, min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
    FROM typed WHERE order_id IS NOT NULL GROUP BY order_id
) a ON a.order_id = b.order_id
