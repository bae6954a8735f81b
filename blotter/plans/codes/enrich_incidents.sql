SELECT id, district, primary_type, arrest, domestic, coalesce(index_code, 'N') AS index_code, occurred_at
FROM incidents LEFT JOIN offense_codes USING (iucr)
