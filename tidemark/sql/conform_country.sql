-- Each distinct country value of the customer feed with its ISO code.
SELECT country,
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
    END AS country_code
FROM (SELECT DISTINCT country FROM raw_customers)
