-- The share of accepted customers with an email, when below three quarters.
WITH t AS (
WITH ctx AS (
    SELECT started_at AS as_of FROM load_runs ORDER BY run_id DESC LIMIT 1
),
bronze AS (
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
latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY source_updated_at DESC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
                 email ASC NULLS FIRST, country ASC NULLS FIRST, signup_date ASC NULLS FIRST
    ) AS rn
    FROM bronze
    WHERE customer_id IS NOT NULL
),
names AS (
    SELECT *, lower(trim(first_name)) AS fl, lower(trim(last_name)) AS ll,
        regexp_matches(trim(email), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$') AS valid
    FROM latest WHERE rn = 1
)
SELECT
    customer_id,
    CASE WHEN first_name IS NOT NULL THEN array_to_string(list_transform(generate_series(1, length(fl)), lambda i:
        CASE WHEN (i = 1 OR (regexp_matches(substr(fl, i - 1, 1), '^[\s\p{P}\p{S}]$') AND substr(fl, i - 1, 1) <> ''''))
                  AND substr(fl, i, 1) <> 'ß'
             THEN upper(substr(fl, i, 1)) ELSE substr(fl, i, 1) END), '') END AS first_name,
    CASE WHEN last_name IS NOT NULL THEN array_to_string(list_transform(generate_series(1, length(ll)), lambda i:
        CASE WHEN (i = 1 OR (regexp_matches(substr(ll, i - 1, 1), '^[\s\p{P}\p{S}]$') AND substr(ll, i - 1, 1) <> ''''))
                  AND substr(ll, i, 1) <> 'ß'
             THEN upper(substr(ll, i, 1)) ELSE substr(ll, i, 1) END), '') END AS last_name,
    CASE WHEN valid THEN lower(trim(email)) END AS email,
    coalesce(valid, false) AS has_valid_email,
    CASE
        WHEN upper(trim(country)) IN ('US', 'USA', 'U.S.', 'U.S.A.', 'UNITED STATES', 'UNITED STATES OF AMERICA') THEN 'US'
        WHEN upper(trim(country)) IN ('CA', 'CAN', 'CANADA') THEN 'CA'
        WHEN upper(trim(country)) IN ('BR', 'BRA', 'BRAZIL', 'BRASIL') THEN 'BR'
        WHEN upper(trim(country)) IN ('KR', 'SOUTH KOREA', 'KOREA, REPUBLIC OF', 'REPUBLIC OF KOREA') THEN 'KR'
        WHEN upper(trim(country)) IN ('IT', 'ITA', 'ITALY', 'ITALIA') THEN 'IT'
        WHEN upper(trim(country)) IN ('FR', 'FRA', 'FRANCE') THEN 'FR'
        WHEN upper(trim(country)) IN ('DE', 'DEU', 'GERMANY', 'DEUTSCHLAND') THEN 'DE'
        WHEN upper(trim(country)) IN ('ES', 'ESP', 'SPAIN', 'ESPANA') THEN 'ES'
        WHEN upper(trim(country)) IN ('PL', 'POL', 'POLAND', 'POLSKA') THEN 'PL'
        WHEN upper(trim(country)) IN ('GH', 'GHA', 'GHANA') THEN 'GH'
        WHEN upper(trim(country)) IN ('NG', 'NGA', 'NIGERIA') THEN 'NG'
        ELSE 'XX'
    END AS country_code,
    signup_date,
    source_updated_at
FROM names
WHERE signup_date IS NOT NULL
)
SELECT count(email) / count(*) AS non_null_share FROM t HAVING count(*) > 0 AND count(email) / count(*) < 0.75
