-- needs: feed_records, continent_records, monthly_batches
WITH weeks AS (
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
    JOIN monthly_batches USING (arrival_month)
    WHERE window_end > coalesce(newest_for_dropping - INTERVAL 7 DAYS, '-infinity')
    GROUP BY continent, week_start
)
SELECT
    (
        SELECT min(arrival_month)
        FROM monthly_batches
        WHERE window_end <= newest_for_freeing - INTERVAL 7 DAYS
    ) AS trigger_month,
    *
FROM weeks
WHERE window_end <= (SELECT max(extracted_timestamp) FROM feed_records) - INTERVAL 7 DAYS
