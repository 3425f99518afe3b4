-- needs: calendar_counts
WITH histories AS (
    SELECT *, list(daily_cases::DOUBLE) OVER (PARTITION BY country_code ORDER BY report_day) AS seen
    FROM calendar_counts
)
SELECT
    country_code,
    report_day,
    daily_cases,
    list_reduce(seen, lambda smooth, cases: 0.25 * cases + 0.75 * smooth) AS smoothed_cases
FROM histories
