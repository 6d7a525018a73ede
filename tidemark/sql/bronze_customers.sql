-- Every customer feed row typed and audit-stamped, as of the last scheduled run.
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
