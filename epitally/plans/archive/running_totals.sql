-- needs: standing_reports
SELECT
    country_code,
    report_time,
    (sum(coalesce(new_confirmed, 0)) OVER so_far)::BIGINT AS running_confirmed,
    (sum(coalesce(new_deaths, 0)) OVER so_far)::BIGINT AS running_deaths,
    (sum(coalesce(new_recovered, 0)) OVER so_far)::BIGINT AS running_recovered
FROM standing_reports
WINDOW so_far AS (PARTITION BY country_code ORDER BY report_time)
