-- needs: feed_records
SELECT DISTINCT
    global_new_confirmed, global_new_deaths, global_new_recovered,
    global_total_confirmed, global_total_deaths, global_total_recovered,
    extracted_timestamp
FROM feed_records
