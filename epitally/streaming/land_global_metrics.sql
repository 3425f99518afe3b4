-- needs: message_fields
SELECT
    counts['global_new_confirmed'] AS global_new_confirmed,
    counts['global_new_deaths'] AS global_new_deaths,
    counts['global_new_recovered'] AS global_new_recovered,
    counts['global_total_confirmed'] AS global_total_confirmed,
    counts['global_total_deaths'] AS global_total_deaths,
    counts['global_total_recovered'] AS global_total_recovered,
    times['extracted_timestamp'] AS extracted_timestamp
FROM message_fields
WHERE topic = 'global_metrics'
