SELECT id, CASE WHEN contains(location_description, 'PRIVATE') THEN 'PRIVATE' ELSE 'PUBLIC' END AS school_type,
    occurred_at, district, block, primary_type, location_description, arrest
FROM incidents
WHERE contains(location_description, 'SCHOOL')
