-- needs: standing_reports
SELECT report_time, count(*) AS country_count, sum(COLUMNS('^(new|total)_'))::BIGINT
FROM standing_reports
WHERE country_code <> 'Global'
GROUP BY report_time
