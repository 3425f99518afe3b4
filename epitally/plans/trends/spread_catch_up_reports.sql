-- needs: calendar_counts, daily_counts
WITH covered AS (
    SELECT
        calendar.*,
        covering.daily_cases AS cases,
        covering.report_day - calendar.report_day AS days_ahead,
        count(*) OVER (PARTITION BY calendar.country_code, covering.report_day) AS days
    FROM calendar_counts AS calendar
    ASOF JOIN daily_counts AS covering
        ON covering.country_code = calendar.country_code
        AND covering.report_day >= calendar.report_day
)
SELECT
    country_code,
    report_day,
    CASE WHEN reported THEN daily_cases END AS reported_cases,
    sign(cases) * ((abs(cases) + days - 1 - days_ahead) // days) AS spread_cases,
    days::INTEGER AS days_covered
FROM covered
