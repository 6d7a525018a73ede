-- Every product catalog row typed and audit-stamped, as of the last scheduled run.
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
