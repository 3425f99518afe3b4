-- needs: archived_reports
SELECT
    report_id,
    country_code,
    report_time,
    coalesce(continent, 'Other') AS continent,
    if(total_confirmed <= 0, 0, total_deaths / total_confirmed * 100) AS death_rate,
    if(total_confirmed <= 0, 0, total_recovered / total_confirmed * 100) AS recovery_rate
FROM archived_reports
LEFT JOIN continent_map USING (country_code)
