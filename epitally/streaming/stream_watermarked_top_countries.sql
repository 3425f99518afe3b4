-- needs: feed_records, monthly_batches
WITH counted AS (
    SELECT feed_records.*, period_start + INTERVAL 30 DAYS AS period_end
    FROM feed_records
    JOIN monthly_batches USING (arrival_month)
    WHERE period_end > coalesce(newest_for_dropping - INTERVAL 30 DAYS, '-infinity')
)
SELECT
    batch.arrival_month AS trigger_month,
    country_code,
    country_name,
    period_start AS window_start,
    period_end AS window_end,
    sum(country_new_confirmed)::BIGINT AS total_cases,
    sum(country_new_deaths)::BIGINT AS total_deaths,
    avg(death_rate) AS average_death_rate,
    avg(country_new_confirmed) AS monthly_avg_cases,
    avg(country_new_deaths) AS monthly_avg_deaths
FROM monthly_batches AS batch
JOIN counted ON counted.arrival_month <= batch.arrival_month
GROUP BY trigger_month, country_code, country_name, period_start, period_end
QUALIFY row_number() OVER (
    PARTITION BY trigger_month
    ORDER BY
        total_cases DESC NULLS LAST, country_code NULLS LAST, period_start, country_name NULLS LAST
) <= 10
