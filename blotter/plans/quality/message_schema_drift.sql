-- uses: classified_messages
WITH properties AS (
    SELECT message_id, arrived_at, unnest(json_keys(record)) AS property, unnest(json_type(record, '$.*')) AS kind
    FROM classified_messages
)
SELECT date_trunc('month', arrived_at)::DATE AS month_start, property,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(DISTINCT message_id) AS messages, min(arrived_at) AS first_arrived_at,
    property IN (
        'ID', 'Case_Number', 'Date', 'Block', 'IUCR', 'Primary_Type', 'Description', 'Location_Description',
        'Arrest', 'Domestic', 'Beat', 'District', 'Ward', 'Community_Area', 'FBI_Code'
    ) AS in_schema
FROM properties
GROUP BY ALL
