WITH cells AS (
    SELECT year(occurred_at)::INT AS calendar_year, column_name, text,
        count(text) OVER (PARTITION BY year(occurred_at), column_name, text) AS uses
    FROM incidents UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        id, case_number, block, iucr, primary_type, description, location_description, beat, district, ward,
        community_area, fbi_code
    ))
)
SELECT calendar_year, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(*) FILTER (text = '') AS empty_count, count(DISTINCT text) AS distinct_count,
    max(length(text))::INT AS max_length, first(text ORDER BY uses DESC, text) AS top_value, max(uses) AS top_count
FROM cells
GROUP BY calendar_year, column_name
