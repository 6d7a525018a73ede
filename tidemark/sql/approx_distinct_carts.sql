-- Distinct text cart ids per ingestion month from payloads that are JSON objects without repeated keys
-- (the sketch is exact at this size).
WITH parsed AS (
    SELECT CAST(date_trunc('month', _ingested_at) AS DATE) AS ingest_month, payload
    FROM raw_orders
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
)
SELECT ingest_month, count(DISTINCT json_extract_string(payload, '$.cart_id')) AS est_carts
FROM parsed
WHERE json_type(payload, '$.cart_id') = 'VARCHAR'
GROUP BY ingest_month
