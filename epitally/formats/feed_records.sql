-- Every feed message as a typed record, with its rates and the windows that hold its time.
WITH cut AS (
    SELECT *, string_split(decode(payload), ',') AS fields FROM feed_messages
), typed AS (
    SELECT
        *,
        list_transform(fields, lambda f: CASE
            WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') THEN TRY_CAST(f AS BIGINT)
        END) AS counts,
        CASE WHEN regexp_full_match(
            fields[16], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?'
        ) THEN epoch_us(TRY_CAST(fields[16] || if(len(fields[16]) = 19, 'Z', '') AS TIMESTAMPTZ))
        END AS micros
    FROM cut
)
SELECT
    message_id,
    make_timestamp(epoch_us(broker_time)) AS arrival,
    CAST(date_trunc('month', arrival) AS DATE) AS arrival_month,
    fields,
    counts,
    counts[1] AS global_new_confirmed,
    counts[2] AS global_new_deaths,
    counts[3] AS global_new_recovered,
    counts[4] AS global_total_confirmed,
    counts[5] AS global_total_deaths,
    counts[6] AS global_total_recovered,
    fields[7] AS country_code,
    fields[8] AS country_name,
    counts[9] AS country_new_deaths,
    counts[10] AS country_new_recovered,
    counts[11] AS country_new_confirmed,
    counts[12] AS country_total_deaths,
    counts[13] AS country_total_confirmed,
    counts[14] AS country_total_recovered,
    fields[15] AS country_slug,
    make_timestamp(micros) AS extracted_timestamp,
    if(counts[13] <= 0, 0, counts[14] / counts[13] * 100) AS recovery_rate,
    if(counts[13] <= 0, 0, counts[12] / counts[13] * 100) AS death_rate,
    time_bucket(INTERVAL 7 DAYS, extracted_timestamp, TIMESTAMP '1970-01-01') AS week_start,
    time_bucket(INTERVAL 30 DAYS, extracted_timestamp, TIMESTAMP '1970-01-01') AS period_start
FROM typed
