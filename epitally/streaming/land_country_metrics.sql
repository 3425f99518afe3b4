-- needs: message_fields
SELECT
    texts['country_code'] AS country_code,
    texts['country_name'] AS country_name,
    counts['country_new_deaths'] AS country_new_deaths,
    counts['country_new_confirmed'] AS country_new_confirmed,
    counts['country_new_recovered'] AS country_new_recovered,
    decimals['death_rate'] AS death_rate,
    decimals['recovery_rate'] AS recovery_rate,
    times['extracted_timestamp'] AS extracted_timestamp
FROM message_fields
WHERE topic = 'country_metrics' AND (clashes['country_code'] OR clashes['country_name']) IS NOT TRUE
