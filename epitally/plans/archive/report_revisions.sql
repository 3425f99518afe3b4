-- needs: archived_reports
WITH versions AS (
    SELECT DISTINCT
        country_code,
        report_time,
        report_id,
        [new_confirmed, new_deaths, new_recovered, total_confirmed, total_deaths, total_recovered]
            AS counts
    FROM archived_reports
    WHERE country_code IS NOT NULL AND report_time IS NOT NULL
), compared AS (
    SELECT
        *,
        lag(counts) OVER (PARTITION BY country_code, report_time ORDER BY report_id) AS earlier
    FROM versions
)
SELECT
    country_code,
    report_time,
    count(*) AS version_count,
    count(*) FILTER (earlier IS NOT NULL AND counts IS DISTINCT FROM earlier) AS revision_count,
    first(counts[1] ORDER BY report_id) AS first_cases,
    last(counts[1] ORDER BY report_id) AS last_cases,
    last_cases - first_cases AS case_change
FROM compared
GROUP BY country_code, report_time
HAVING revision_count > 0
