-- needs: result_rows
SELECT
    result_name AS table_name,
    date_trunc('month', moment)::DATE AS month_start,
    count(*) AS row_count,
    sum(cases)::BIGINT AS new_cases
FROM result_rows
GROUP BY ALL
