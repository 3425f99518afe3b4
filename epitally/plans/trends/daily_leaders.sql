-- needs: daily_counts
SELECT
    report_day,
    (row_number() OVER (same_day ORDER BY daily_cases DESC, country_code))::INT AS place,
    country_code,
    country_name,
    daily_cases AS new_cases,
    (sum(daily_cases) OVER same_day)::BIGINT AS global_new_cases
FROM daily_counts
LEFT JOIN country_registry USING (country_code)
WHERE country_code <> 'Global'
WINDOW same_day AS (PARTITION BY report_day)
QUALIFY place <= 3 AND daily_cases > 0
