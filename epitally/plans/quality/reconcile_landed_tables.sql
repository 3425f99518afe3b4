-- needs: stored_fields, compact_country_table
WITH daily AS (
    SELECT
        country_code,
        time_bucket(INTERVAL 7 DAYS, extracted_timestamp, TIMESTAMP '1970-01-01') AS window_start,
        sum(country_new_confirmed)::BIGINT AS daily_cases
    FROM compact_country_table
    GROUP BY ALL
), weekly AS (
    SELECT texts[1] AS country_code, times[6] AS window_start, counts[4] AS weekly_cases
    FROM stored_fields
    WHERE folder = 'weekly_metrics' AND texts[1] IS NOT NULL AND times[6] IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY texts[1], times[6] ORDER BY landed_at DESC, line_id DESC
    )
)
SELECT
    country_code,
    window_start,
    CASE
        WHEN weekly.country_code IS NULL THEN 'only_daily'
        WHEN daily.country_code IS NULL THEN 'only_weekly'
        WHEN daily_cases IS NOT DISTINCT FROM weekly_cases THEN 'same'
        ELSE 'different'
    END AS status,
    daily_cases,
    weekly_cases
FROM daily
FULL JOIN weekly USING (country_code, window_start)
