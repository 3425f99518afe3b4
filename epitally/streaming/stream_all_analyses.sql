-- needs: result_rows
SELECT
    names.result_name,
    count(result_rows.result_name) AS row_count,
    sum(cases)::BIGINT AS new_cases,
    sum(deaths)::BIGINT AS new_deaths
FROM (
    VALUES
        ('global_metrics'), ('country_metrics'), ('continent_metrics'), ('weekly_metrics'),
        ('top_countries_metrics')
) AS names(result_name)
LEFT JOIN result_rows ON result_rows.result_name = names.result_name
GROUP BY names.result_name
