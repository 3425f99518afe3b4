-- needs: global_metrics
SELECT '{' || concat_ws(
    ',',
    '"Global_new_confirmed":' || global_new_confirmed,
    '"Global_new_deaths":' || global_new_deaths,
    '"Global_new_recovered":' || global_new_recovered,
    '"Global_total_confirmed":' || global_total_confirmed,
    '"Global_total_deaths":' || global_total_deaths,
    '"Global_total_recovered":' || global_total_recovered,
    '"Extracted_timestamp":' || strftime(extracted_timestamp, '"%Y-%m-%d %H:%M:%S"')
) || '}' AS message
FROM global_metrics
