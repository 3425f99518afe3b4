-- needs: standing_reports
WITH reports AS (
    SELECT * FROM standing_reports WHERE country_code <> 'Global' AND total_confirmed IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE AS today
    FROM reports
), contributions AS (
    SELECT grid.today, reports.*
    FROM (SELECT * FROM calendar, (SELECT DISTINCT country_code FROM reports)) AS grid
    ASOF JOIN reports
        ON reports.country_code = grid.country_code
        AND grid.today + INTERVAL 1 DAY > reports.report_time
), sums AS (
    SELECT
        coalesce(continent_map.continent, 'Other') AS continent,
        today AS report_day,
        count(*) AS country_count,
        sum(total_confirmed)::BIGINT AS total_confirmed,
        sum(coalesce(total_deaths, 0))::BIGINT AS total_deaths,
        sum(coalesce(total_recovered, 0))::BIGINT AS total_recovered
    FROM contributions
    LEFT JOIN continent_map USING (country_code)
    GROUP BY 1, 2
)
SELECT
    *,
    total_confirmed - total_deaths - total_recovered AS active_cases,
    if(total_confirmed <= 0, 0, total_deaths / total_confirmed * 100) AS death_rate
FROM sums
