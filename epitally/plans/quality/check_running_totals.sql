-- needs: standing_reports
WITH measured AS (
    SELECT
        country_code,
        report_time,
        unnest(['confirmed', 'deaths', 'recovered']) AS measure,
        unnest([new_confirmed, new_deaths, new_recovered]) AS added,
        unnest([total_confirmed, total_deaths, total_recovered]) AS stated_total
    FROM standing_reports
)
SELECT
    country_code,
    report_time,
    measure,
    lag(report_time) OVER in_order AS previous_time,
    stated_total,
    lag(stated_total) OVER in_order + added AS expected_total,
    stated_total - expected_total AS difference
FROM measured
WINDOW in_order AS (PARTITION BY country_code, measure ORDER BY report_time)
QUALIFY difference <> 0
