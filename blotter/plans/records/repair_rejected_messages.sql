-- uses: classified_messages
WITH repaired AS (
    SELECT arrived_at, message_id, record ->> 'ID' AS id, record ->> 'Case_Number' AS case_number,
        CASE
            WHEN regexp_full_match(record ->> 'Date', '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
            THEN try_strptime(replace(record ->> 'Date', 'T', ' '), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(record ->> 'Date', '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d?:\d\d? [AaPp][Mm]')
            THEN try_strptime(upper(record ->> 'Date'), '%m/%d/%Y %I:%M:%S %p')
        END AS occurred_at,
        record ->> 'Block' AS block, record ->> 'IUCR' AS iucr,
        coalesce(record ->> 'Primary_Type', upper(primary_description)) AS primary_type,
        record ->> 'Description' AS description, record ->> 'Location_Description' AS location_description,
        lower(record ->> 'Arrest') = 'true' AS arrest, lower(record ->> 'Domestic') = 'true' AS domestic,
        record ->> 'Beat' AS beat, record ->> 'District' AS district, record ->> 'Ward' AS ward,
        record ->> 'Community_Area' AS community_area, record ->> 'FBI_Code' AS fbi_code,
        classified_messages.occurred_at IS NULL AS time_repaired, (record ->> 'Primary_Type') IS NULL AS type_repaired
    FROM classified_messages LEFT JOIN offense_codes ON offense_codes.iucr = (record ->> 'IUCR')
    WHERE reason IS NOT NULL
)
FROM repaired
WHERE year(occurred_at) >= 1 AND primary_type IS NOT NULL AND arrest IS NOT NULL AND domestic IS NOT NULL
