-- needs: continent_records
SELECT
    continent,
    week_start AS window_start,
    week_start + INTERVAL 7 DAYS AS window_end,
    sum(country_new_confirmed)::BIGINT AS continent_new_cases,
    sum(country_new_deaths)::BIGINT AS continent_new_deaths,
    sum(country_new_recovered)::BIGINT AS continent_new_recovered,
    avg(death_rate) AS avg_death_rate,
    avg(recovery_rate) AS avg_recovery_rate
FROM continent_records
GROUP BY continent, week_start
