WITH slugs AS (
    SELECT country_code, country_name, replace(lower(country_name), ' ', '-') AS slug
    FROM country_registry
)
SELECT *, count(*) OVER (PARTITION BY slug) AS countries_with_slug
FROM slugs
