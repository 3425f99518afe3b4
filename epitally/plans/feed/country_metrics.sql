-- needs: feed_records
SELECT DISTINCT
    country_code, country_name, country_new_deaths, country_new_recovered, country_new_confirmed,
    extracted_timestamp, recovery_rate, death_rate
FROM feed_records
