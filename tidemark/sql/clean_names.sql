-- Each distinct non-null first or last name, trimmed and capitalised word by word.
WITH names AS (
    SELECT DISTINCT name FROM (
        SELECT first_name AS name FROM raw_customers UNION ALL SELECT last_name FROM raw_customers
    ) WHERE name IS NOT NULL
),
prepared AS (SELECT name, lower(trim(name)) AS nl FROM names)
SELECT name,
    CASE WHEN name IS NOT NULL THEN array_to_string(list_transform(generate_series(1, length(nl)), lambda i:
        CASE WHEN (i = 1 OR (regexp_matches(substr(nl, i - 1, 1), '^[\s\p{P}\p{S}]$') AND substr(nl, i - 1, 1) <> ''''))
                  AND substr(nl, i, 1) <> 'ß'
             THEN upper(substr(nl, i, 1)) ELSE substr(nl, i, 1) END), '') END AS name_clean
FROM prepared
