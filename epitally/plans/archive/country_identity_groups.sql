WITH RECURSIVE aliases AS (
    SELECT DISTINCT country_code, country_name
    FROM country_reports
    WHERE country_code <> '' AND country_name <> ''
), reached(country_code, other) AS (
    SELECT country_code, country_code FROM aliases
    UNION
    SELECT reached.country_code, there.country_code
    FROM reached
    JOIN aliases AS here ON here.country_code = reached.other
    JOIN aliases AS there ON there.country_name = here.country_name
)
SELECT country_code, min(other) AS group_code, count(DISTINCT other) AS group_size
FROM reached
GROUP BY country_code
