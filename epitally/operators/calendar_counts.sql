-- Daily counts for every day from a code's first to its last report.
-- needs: daily_counts
WITH calendar AS (
    SELECT
        country_code,
        unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE
            AS report_day
    FROM daily_counts
    GROUP BY country_code
)
SELECT
    country_code,
    report_day,
    counted.daily_cases IS NOT NULL AS reported,
    coalesce(counted.daily_cases, 0) AS daily_cases,
    coalesce(counted.daily_deaths, 0) AS daily_deaths
FROM calendar
LEFT JOIN daily_counts AS counted USING (country_code, report_day)
