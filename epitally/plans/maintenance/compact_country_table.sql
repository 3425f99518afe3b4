-- needs: stored_fields
SELECT
    texts[1] AS country_code,
    times[8] AS extracted_timestamp,
    texts[2] AS country_name,
    counts[3] AS country_new_deaths,
    counts[4] AS country_new_confirmed,
    counts[5] AS country_new_recovered,
    decimals[6] AS death_rate,
    decimals[7] AS recovery_rate,
    count(*) OVER (PARTITION BY texts[1], times[8]) AS line_count
FROM stored_fields
WHERE folder = 'country_metrics' AND texts[1] IS NOT NULL AND times[8] IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY texts[1], times[8] ORDER BY landed_at DESC, line_id DESC
)
