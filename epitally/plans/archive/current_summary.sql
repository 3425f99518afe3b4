-- needs: standing_reports
WITH newest AS (
    SELECT country_code, country_name, report_time, COLUMNS('^(new|total)_')
    FROM standing_reports
    WHERE country_code <> 'Global'
    QUALIFY report_time = max(report_time) OVER (PARTITION BY country_code)
)
SELECT * FROM newest
UNION ALL
SELECT 'Global', NULL, max(report_time), sum(COLUMNS('^(new|total)_'))::BIGINT
FROM newest
HAVING count(*) > 0
