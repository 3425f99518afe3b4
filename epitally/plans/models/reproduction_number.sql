-- needs: spread_catch_up_reports
WITH densities AS (
    SELECT days, days ** ((4.7 / 2.9) ** 2 - 1) * exp(-days * 4.7 / 2.9 ** 2) AS density
    FROM (SELECT unnest(generate_series(1, 14))::INTEGER AS days)
), calendar AS (
    SELECT
        country_code,
        report_day,
        greatest(spread_cases, 0) AS cases,
        report_day - min(report_day) OVER (PARTITION BY country_code) AS days_before
    FROM spread_catch_up_reports
    WHERE country_code <> 'Global'
), causes AS (
    SELECT
        country_code,
        report_day + days AS report_day,
        sum(cases * density) / (SELECT sum(density) FROM densities) AS infectious
    FROM calendar, densities
    GROUP BY 1, 2
), weeks AS (
    SELECT
        country_code,
        report_day,
        (sum(cases) OVER last_week)::BIGINT AS weekly_cases,
        sum(infectious) OVER last_week AS weekly_infectious
    FROM calendar
    JOIN causes USING (country_code, report_day)
    WINDOW last_week AS (PARTITION BY country_code ORDER BY report_day ROWS 6 PRECEDING)
    QUALIFY days_before >= 20 AND weekly_infectious > 0
)
SELECT
    country_code,
    report_day,
    weekly_cases,
    shape / (0.2 + weekly_infectious) AS reproduction,
    reproduction * (1 - 1 / (9 * shape) - 1.96 / sqrt(9 * shape)) ** 3 AS low,
    reproduction * (1 - 1 / (9 * shape) + 1.96 / sqrt(9 * shape)) ** 3 AS high
FROM (SELECT *, weekly_cases + 1 AS shape FROM weeks)
