-- Every export line with its fields, its time and the reason for rejecting it, if any.
WITH split AS (
    SELECT *, string_split(array_to_string(list_transform(string_split(line, '"'), lambda part, place:
        CASE WHEN (len(string_split(line, '"')) - place) % 2 = 0 THEN replace(part, ',', chr(10)) ELSE part END
    ), '"'), chr(10)) AS fields
    FROM incident_lines
), timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(fields[3], '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d?:\d\d? [AaPp][Mm]')
        THEN try_strptime(upper(fields[3]), '%m/%d/%Y %I:%M:%S %p')
    END AS occurred_at
    FROM split
)
SELECT *, CASE
    WHEN len(fields) < 15 THEN 'too_few_fields'
    WHEN fields[3] = 'Date' THEN 'header'
    WHEN occurred_at IS NULL OR year(occurred_at) < 1 THEN 'bad_date'
END AS reason
FROM timed
