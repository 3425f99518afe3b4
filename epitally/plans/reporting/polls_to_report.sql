-- needs: ingest_summary_to_feed
WITH cut AS (
    SELECT string_split(feed_line, ',') AS fields FROM ingest_summary_to_feed
), records AS (
    SELECT
        fields[7] AS country_code,
        fields[8] AS country_name,
        NOT regexp_matches(',' || fields[7] || ',' || fields[8] || ',', ',\\N,|[\r\n]') AS storable,
        list_transform(fields, lambda f: CASE
            WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') THEN TRY_CAST(f AS BIGINT)
        END) AS counts,
        make_timestamp(CASE WHEN regexp_full_match(
            fields[16], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?'
        ) THEN epoch_us(TRY_CAST(fields[16] || if(len(fields[16]) = 19, 'Z', '') AS TIMESTAMPTZ))
        END) AS moment,
        time_bucket(INTERVAL 7 DAYS, moment, TIMESTAMP '1970-01-01') AS week_start,
        time_bucket(INTERVAL 30 DAYS, moment, TIMESTAMP '1970-01-01') AS period_start
    FROM cut
), timed AS (
    SELECT records.*, coalesce(continent_map.continent, 'Other') AS continent
    FROM records
    LEFT JOIN continent_map USING (country_code)
    WHERE moment IS NOT NULL
), countries AS (
    SELECT DISTINCT
        country_code, country_name, counts[9], counts[10], counts[11] AS cases, moment,
        if(counts[13] <= 0, 0, counts[14] / counts[13] * 100),
        if(counts[13] <= 0, 0, counts[12] / counts[13] * 100)
    FROM records
    WHERE storable
), top_ten AS (
    SELECT storable
    FROM timed
    GROUP BY country_code, country_name, period_start, storable
    ORDER BY sum(counts[11]) DESC NULLS LAST, country_code, period_start, country_name
    LIMIT 10
)
SELECT
    (row_number() OVER (ORDER BY cases DESC, country_name NULLS LAST))::INT AS place,
    country_name,
    cases AS country_new_confirmed,
    (SELECT max(moment) FROM timed) AS report_time,
    (SELECT max(counts[1]) FROM timed WHERE moment = (SELECT max(moment) FROM timed))
        AS global_new_confirmed,
    (SELECT count(DISTINCT (counts[1:6], moment)) FROM records) AS global_rows,
    (SELECT count(*) FROM countries) AS country_rows,
    (SELECT count(DISTINCT (continent, week_start)) FROM timed) AS continent_rows,
    (SELECT count(DISTINCT (country_code, country_name, week_start)) FROM timed WHERE storable)
        AS weekly_rows,
    (SELECT count(*) FROM top_ten WHERE storable) AS top_rows
FROM countries
WHERE cases > 0
QUALIFY place <= 3
