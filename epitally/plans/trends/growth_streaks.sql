-- needs: week_over_week
WITH numbered AS (
    SELECT
        *,
        count(*) FILTER ((weekly_cases > previous_cases) IS NOT TRUE)
            OVER (PARTITION BY country_code ORDER BY window_start) AS breaks
    FROM week_over_week
)
SELECT
    country_code,
    min(window_start) AS first_week,
    max(window_start) AS last_week,
    count(*)::INT AS rising_weeks,
    arg_min(previous_cases, window_start) AS cases_before,
    arg_max(weekly_cases, window_start) AS cases_last
FROM numbered
WHERE weekly_cases > previous_cases
GROUP BY country_code, breaks
HAVING count(*) >= 3
