-- New cases and deaths per code and day with a standing report.
-- needs: standing_reports
SELECT
    country_code,
    report_day,
    sum(coalesce(new_confirmed, 0))::BIGINT AS daily_cases,
    sum(coalesce(new_deaths, 0))::BIGINT AS daily_deaths
FROM standing_reports
GROUP BY ALL
