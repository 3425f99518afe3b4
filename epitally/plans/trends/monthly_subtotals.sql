-- needs: standing_reports
WITH placed AS (
    SELECT
        standing_reports.*,
        date_trunc('month', report_time)::DATE AS month_start,
        coalesce(continent_map.continent, 'Other') AS continent
    FROM standing_reports
    LEFT JOIN continent_map USING (country_code)
    WHERE country_code <> 'Global'
)
SELECT
    month_start,
    CASE grouping(continent, country_code) WHEN 0 THEN 'country' WHEN 1 THEN 'continent'
        ELSE 'world' END AS area_level,
    continent,
    country_code,
    sum(new_confirmed)::BIGINT AS new_cases,
    sum(new_deaths)::BIGINT AS new_deaths,
    sum(new_recovered)::BIGINT AS new_recovered,
    count(DISTINCT country_code) AS country_count
FROM placed
GROUP BY month_start, ROLLUP (continent, country_code)
