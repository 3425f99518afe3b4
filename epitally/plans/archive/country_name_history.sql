-- needs: standing_reports
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY country_code ORDER BY report_time)
        - row_number() OVER (PARTITION BY country_code, country_name ORDER BY report_time) AS island
    FROM standing_reports
    WHERE country_name <> ''
)
SELECT
    country_code,
    min(report_time) AS valid_from,
    lead(min(report_time)) OVER (PARTITION BY country_code ORDER BY min(report_time)) AS valid_to,
    country_name,
    count(*) AS report_count
FROM islands
GROUP BY country_code, country_name, island
