-- needs: standing_reports, standing_records
WITH versions AS (
    SELECT country_code, report_time, country_name, COLUMNS('^(new|total)_'), 'archive' AS side
    FROM standing_reports
    UNION ALL
    SELECT
        country_code, extracted_timestamp, country_name,
        country_new_confirmed, country_new_deaths, country_new_recovered,
        country_total_confirmed, country_total_deaths, country_total_recovered, 'feed'
    FROM standing_records
)
SELECT * EXCLUDE (side), if(count(*) OVER same_key = 2, 'both', side) AS origin
FROM versions
WINDOW same_key AS (PARTITION BY country_code, report_time)
QUALIFY side = 'feed' OR origin = 'archive'
