-- needs: feed_records
WITH shifted AS (
    SELECT *, (len(fields) - 16) // 2 AS commas, fields[-1] AS time_text
    FROM feed_records
    WHERE len(fields) > 16 AND len(fields) = 16 + 2 * commas
), restored AS (
    SELECT
        message_id,
        global_new_confirmed, global_new_deaths, global_new_recovered,
        global_total_confirmed, global_total_deaths, global_total_recovered,
        country_code,
        array_to_string(fields[8:8 + commas], ',') AS country_name,
        counts[9 + commas] AS country_new_deaths,
        counts[10 + commas] AS country_new_recovered,
        counts[11 + commas] AS country_new_confirmed,
        counts[12 + commas] AS country_total_deaths,
        counts[13 + commas] AS country_total_confirmed,
        counts[14 + commas] AS country_total_recovered,
        array_to_string(fields[15 + commas:-2], ',') AS country_slug,
        CASE WHEN regexp_full_match(
            time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?'
        ) THEN make_timestamp(
            epoch_us(TRY_CAST(time_text || if(len(time_text) = 19, 'Z', '') AS TIMESTAMPTZ))
        ) END AS extracted_timestamp
    FROM shifted
)
SELECT * FROM restored WHERE country_slug = replace(lower(country_name), ' ', '-')
