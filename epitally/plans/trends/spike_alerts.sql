-- needs: daily_counts
SELECT
    today.country_code,
    today.report_day,
    today.daily_cases,
    count(*)::INT AS baseline_days,
    median(earlier.daily_cases) AS baseline_median
FROM daily_counts AS today
JOIN daily_counts AS earlier
    ON earlier.country_code = today.country_code
    AND earlier.report_day BETWEEN today.report_day - 28 AND today.report_day - 1
GROUP BY today.country_code, today.report_day, today.daily_cases
HAVING baseline_days >= 14 AND baseline_median > 0 AND today.daily_cases > 3 * baseline_median
