-- uses: classified_messages
SELECT message_id, arrived_at, record ->> 'ID' AS id, record ->> 'Case_Number' AS case_number, occurred_at,
    record ->> 'Block' AS block, record ->> 'IUCR' AS iucr, record ->> 'Primary_Type' AS primary_type,
    record ->> 'Description' AS description, record ->> 'Location_Description' AS location_description,
    lower(record ->> 'Arrest') = 'true' AS arrest, lower(record ->> 'Domestic') = 'true' AS domestic,
    record ->> 'Beat' AS beat, record ->> 'District' AS district, record ->> 'Ward' AS ward,
    record ->> 'Community_Area' AS community_area, record ->> 'FBI_Code' AS fbi_code
FROM classified_messages
WHERE reason IS NULL
