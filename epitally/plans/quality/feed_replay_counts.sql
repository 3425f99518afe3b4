-- needs: feed_records
SELECT
    country_code, country_name, country_new_deaths, country_new_recovered, country_new_confirmed,
    extracted_timestamp, recovery_rate, death_rate, count(*) AS deliveries
FROM feed_records
GROUP BY ALL
