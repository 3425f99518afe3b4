-- needs: standing_reports
WITH totals AS (
    SELECT country_code, report_day, arg_max(total_confirmed, report_time) AS total
    FROM standing_reports
    WHERE total_confirmed > 0
    GROUP BY ALL
)
SELECT
    today.country_code,
    today.report_day,
    today.total AS total_confirmed,
    max(earlier.report_day) AS half_day,
    (today.report_day - max(earlier.report_day))::INT AS doubling_days
FROM totals AS today
LEFT JOIN totals AS earlier
    ON earlier.country_code = today.country_code
    AND earlier.report_day < today.report_day
    AND 2 * earlier.total::HUGEINT <= today.total
GROUP BY today.country_code, today.report_day, today.total
