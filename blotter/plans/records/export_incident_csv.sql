SELECT id, array_to_string(list_transform(texts, lambda text:
    CASE WHEN regexp_matches(text, '[,"]') THEN '"' || replace(text, '"', '""') || '"' ELSE text END
), ',') AS line
FROM (
    SELECT id, list_transform([
        id, case_number, strftime(occurred_at, '%m/%d/%Y %I:%M:%S %p'), block, iucr, primary_type, description,
        location_description, arrest::VARCHAR, domestic::VARCHAR, beat, district, ward, community_area, fbi_code
    ], lambda text: regexp_replace(coalesce(text, ''), '[\r\n]', ' ', 'g')) AS texts
    FROM incidents
    WHERE occurred_at IS NOT NULL
)
