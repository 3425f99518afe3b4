-- Every landed line's fields by position, read as each kind of value.
WITH cut AS (
    SELECT
        line_id,
        folder,
        landed_at,
        list_transform(string_split(line_text, ','), lambda f: nullif(f, '\N')) AS texts
    FROM landed_lines
), spelled AS (
    SELECT
        *,
        list_transform(texts, lambda f: CASE
            WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN f
        END) AS numbers
    FROM cut
)
SELECT
    *,
    list_transform(texts, lambda f: CASE
        WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') THEN TRY_CAST(f AS BIGINT)
    END) AS counts,
    list_transform(numbers, lambda f: TRY_CAST(f AS DOUBLE)) AS doubles,
    list_transform(
        numbers, lambda f: TRY_CAST(round(TRY_CAST(f AS DECIMAL(38, 24)), 6) AS DECIMAL(10, 6))
    ) AS decimals,
    list_transform(texts, lambda f: make_timestamp(CASE WHEN regexp_full_match(
        f, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?'
    ) THEN epoch_us(TRY_CAST(f || if(len(f) = 19, 'Z', '') AS TIMESTAMPTZ)) END)) AS times
FROM spelled
