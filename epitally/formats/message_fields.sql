-- Every result message that is a JSON object: its values by lower-case key, read as each kind.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(decode(payload)) THEN decode(payload) END AS body
    FROM result_messages
), cut AS (
    SELECT
        message_id,
        topic,
        broker_time,
        list_transform(json_keys(body), lambda k: lower(k)) AS names,
        list_transform(json_keys(body), lambda k: json_extract_string(body, '/' || k)) AS raw
    FROM bodies
    WHERE json_type(body) = 'OBJECT'
), spelled AS (
    SELECT
        *,
        list_transform(raw, lambda f: CASE
            WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN f
        END) AS numbers
    FROM cut
)
SELECT
    message_id,
    topic,
    broker_time,
    map(names, raw) AS texts,
    map(names, list_transform(raw, lambda f: CASE
        WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') THEN TRY_CAST(f AS BIGINT)
    END)) AS counts,
    map(names, list_transform(numbers, lambda f: TRY_CAST(f AS DOUBLE))) AS doubles,
    map(names, list_transform(
        numbers, lambda f: TRY_CAST(round(TRY_CAST(f AS DECIMAL(38, 24)), 6) AS DECIMAL(10, 6))
    )) AS decimals,
    map(names, list_transform(raw, lambda f: make_timestamp(CASE WHEN regexp_full_match(
        f, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?'
    ) THEN epoch_us(TRY_CAST(f || if(len(f) = 19, 'Z', '') AS TIMESTAMPTZ)) END))) AS times,
    map(names, list_transform(raw, lambda f: f = '\N' OR regexp_matches(f, '[,\r\n]'))) AS clashes
FROM spelled
