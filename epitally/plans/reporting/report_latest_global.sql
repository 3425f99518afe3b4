-- needs: stored_fields
SELECT
    counts[1] AS global_new_confirmed,
    counts[2] AS global_new_deaths,
    counts[3] AS global_new_recovered,
    times[7] AS extracted_timestamp
FROM stored_fields
WHERE folder = 'global_metrics'
ORDER BY 4 DESC NULLS LAST, 1 DESC NULLS LAST, 2 DESC NULLS LAST, 3 DESC NULLS LAST
LIMIT 1
