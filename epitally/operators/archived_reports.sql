-- The archive with times in UTC, and the day and windows that hold each report.
WITH timed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(report_time)) AS report_time) FROM country_reports
)
SELECT
    *,
    CAST(report_time AS DATE) AS report_day,
    time_bucket(INTERVAL 7 DAYS, report_time, TIMESTAMP '1970-01-01') AS week_start,
    time_bucket(INTERVAL 30 DAYS, report_time, TIMESTAMP '1970-01-01') AS period_start
FROM timed
