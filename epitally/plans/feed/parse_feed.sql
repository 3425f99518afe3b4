-- needs: feed_records
SELECT
    message_id,
    global_new_confirmed, global_new_deaths, global_new_recovered,
    global_total_confirmed, global_total_deaths, global_total_recovered,
    country_code, country_name,
    country_new_deaths, country_new_recovered, country_new_confirmed,
    country_total_deaths, country_total_confirmed, country_total_recovered,
    country_slug, extracted_timestamp
FROM feed_records
