-- needs: summary_entries
SELECT
    poll_id,
    entry_index,
    counts[1] AS global_new_confirmed,
    counts[2] AS global_new_deaths,
    counts[3] AS global_new_recovered,
    counts[4] AS global_total_confirmed,
    counts[5] AS global_total_deaths,
    counts[6] AS global_total_recovered,
    country_code,
    fields[8] AS country_name,
    counts[9] AS country_new_deaths,
    counts[10] AS country_new_recovered,
    counts[11] AS country_new_confirmed,
    counts[12] AS country_total_deaths,
    counts[13] AS country_total_confirmed,
    counts[14] AS country_total_recovered,
    fields[15] AS country_slug,
    report_time AS extracted_timestamp
FROM summary_entries
