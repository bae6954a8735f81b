-- Every message with its JSON object, its time and the reason why it is invalid, if any.
WITH parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS record
    FROM incident_messages
), timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(record ->> 'Date', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(record ->> 'Date', '%Y-%m-%d %H:%M:%S')
    END AS occurred_at
    FROM parsed
)
SELECT *, CASE
    WHEN coalesce(payload, '') = '' THEN 'no_payload'
    WHEN record IS NULL THEN 'not_json_object'
    WHEN occurred_at IS NULL OR year(occurred_at) < 1 THEN 'bad_date'
    WHEN (record ->> 'Primary_Type') IS NULL OR (record ->> 'Arrest') IS NULL OR (record ->> 'Domestic') IS NULL
    THEN 'missing_field'
END AS reason
FROM timed
