-- The archived version with the highest id per code and time.
-- needs: archived_reports
SELECT *
FROM archived_reports
WHERE country_code IS NOT NULL AND report_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code, report_time ORDER BY report_id DESC) = 1
