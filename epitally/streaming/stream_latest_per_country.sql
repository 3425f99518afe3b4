-- needs: standing_records
SELECT
    country_code, message_id, country_name, extracted_timestamp,
    country_total_confirmed, country_total_deaths, country_total_recovered, death_rate
FROM standing_records
WHERE country_code <> 'Global'
QUALIFY extracted_timestamp = max(extracted_timestamp) OVER (PARTITION BY country_code)
