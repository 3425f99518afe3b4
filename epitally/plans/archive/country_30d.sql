-- needs: archived_reports
SELECT
    country_code,
    country_name,
    period_start AS window_start,
    period_start + INTERVAL 30 DAYS AS window_end,
    sum(new_confirmed)::BIGINT AS total_cases,
    sum(new_deaths)::BIGINT AS total_deaths,
    avg(if(total_confirmed <= 0, 0, r.total_deaths / total_confirmed * 100)) AS average_death_rate,
    avg(new_confirmed) AS monthly_avg_cases,
    avg(new_deaths) AS monthly_avg_deaths
FROM archived_reports AS r
WHERE report_time IS NOT NULL
GROUP BY country_code, country_name, period_start
