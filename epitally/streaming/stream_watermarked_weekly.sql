-- needs: feed_records, monthly_batches
SELECT
    country_code,
    country_name,
    week_start AS window_start,
    count(*) AS record_count,
    sum(country_new_confirmed)::BIGINT AS weekly_new_cases
FROM feed_records
JOIN monthly_batches USING (arrival_month)
WHERE week_start + INTERVAL 7 DAYS > coalesce(newest_for_dropping - INTERVAL 7 DAYS, '-infinity')
GROUP BY ALL
