-- The dated, typed incidents on well-formed blocks.
SELECT id, occurred_at, upper(primary_type) AS primary_type, block[7:] AS street, block[1:3]::INT AS number
FROM incidents
WHERE regexp_full_match(block, '(?s)[0-9]{3}XX .+') AND occurred_at IS NOT NULL AND primary_type IS NOT NULL
