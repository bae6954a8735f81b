-- uses: load_incident_lines, stream_upsert_incidents
WITH exported AS (
    SELECT * FROM load_incident_lines WHERE id <> '' QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
), compared AS (
    SELECT id,
        CASE WHEN message_id IS NULL THEN 'only_export' WHEN line_id IS NULL THEN 'only_stream' ELSE 'differs' END
            AS status,
        line_id, message_id, concat_ws(',',
            CASE WHEN e.occurred_at <> s.occurred_at THEN 'occurred_at' END,
            CASE WHEN e.iucr <> coalesce(s.iucr, '') THEN 'iucr' END,
            CASE WHEN e.primary_type <> s.primary_type THEN 'primary_type' END,
            CASE WHEN e.arrest <> s.arrest THEN 'arrest' END,
            CASE WHEN e.domestic <> s.domestic THEN 'domestic' END,
            CASE WHEN e.district <> coalesce(s.district, '') THEN 'district' END
        ) AS differing
    FROM exported AS e FULL JOIN stream_upsert_incidents AS s USING (id)
)
SELECT id, status, line_id, message_id, CASE WHEN status = 'differs' THEN differing END AS differing_fields
FROM compared
WHERE status <> 'differs' OR differing <> ''
