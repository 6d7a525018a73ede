-- Accepted products with unit price outside 0.01 to 10,000.
WITH t AS (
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
SELECT product_id, unit_price FROM t WHERE unit_price < 0.01 OR unit_price > 10000
