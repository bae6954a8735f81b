SELECT id, rule_name
FROM (
    SELECT id, unnest([
        CASE WHEN occurred_at IS NULL OR primary_type IS NULL OR arrest IS NULL OR domestic IS NULL
            THEN 'missing_required' END,
        CASE WHEN offense_codes.iucr IS NULL THEN 'unknown_code' END,
        CASE WHEN upper(primary_type) <> upper(primary_description) THEN 'type_mismatch' END,
        CASE WHEN district IS NULL OR NOT regexp_full_match(district, '[0-9]{3}') THEN 'bad_district' END,
        CASE WHEN regexp_full_match(district, '[0-9]{3}') AND regexp_full_match(beat, '[0-9]{4}')
            AND beat[1:2] <> district[2:3] THEN 'beat_outside_district' END
    ]) AS rule_name
    FROM incidents LEFT JOIN offense_codes ON incidents.iucr = offense_codes.iucr
)
WHERE rule_name IS NOT NULL
