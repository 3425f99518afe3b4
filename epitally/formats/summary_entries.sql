-- Every country entry of a usable poll, as its 16 feed fields in order, raw and typed.
-- needs: poll_statuses
WITH listed AS (
    SELECT
        poll_id,
        poll_time,
        json_extract(body, '$.Global') AS g,
        json_extract(body, '$.Countries[*]') AS entries
    FROM poll_statuses
    WHERE status = 'usable'
), numbered AS (
    SELECT poll_id, poll_time, g, unnest(entries) AS e, unnest(range(len(entries))) AS position
    FROM listed
), cut AS (
    SELECT
        poll_id,
        poll_time,
        CAST(position AS INTEGER) AS entry_index,
        [
            g ->> '$.NewConfirmed', g ->> '$.NewDeaths', g ->> '$.NewRecovered',
            g ->> '$.TotalConfirmed', g ->> '$.TotalDeaths', g ->> '$.TotalRecovered',
            e ->> '$.CountryCode', e ->> '$.Country',
            e ->> '$.NewDeaths', e ->> '$.NewRecovered', e ->> '$.NewConfirmed',
            e ->> '$.TotalDeaths', e ->> '$.TotalConfirmed', e ->> '$.TotalRecovered',
            e ->> '$.Slug', e ->> '$.Date'
        ] AS fields
    FROM numbered
)
SELECT
    *,
    fields[7] AS country_code,
    list_transform(fields, lambda f: CASE
        WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') THEN TRY_CAST(f AS BIGINT)
    END) AS counts,
    make_timestamp(CASE WHEN regexp_full_match(
        fields[16], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?'
    ) THEN epoch_us(TRY_CAST(fields[16] || if(len(fields[16]) = 19, 'Z', '') AS TIMESTAMPTZ))
    END) AS report_time
FROM cut
WHERE fields[7] IS DISTINCT FROM 'Global'
