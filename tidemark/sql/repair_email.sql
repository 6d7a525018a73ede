-- Each distinct email value, repaired (trimmed, lower-cased when valid), with its validity flag.
SELECT email,
    CASE WHEN regexp_matches(trim(email), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$')
         THEN lower(trim(email)) END AS email_clean,
    coalesce(regexp_matches(trim(email), '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false) AS has_valid_email
FROM (SELECT DISTINCT email FROM raw_customers)
