WITH blocks AS (
    SELECT year(occurred_at)::INT AS calendar_year, district, block, count(*) AS index_crimes
    FROM incidents JOIN offense_codes USING (iucr)
    WHERE index_code = 'I' AND occurred_at IS NOT NULL AND block IS NOT NULL
    GROUP BY ALL
)
SELECT calendar_year, district,
    (row_number() OVER (PARTITION BY calendar_year, district ORDER BY index_crimes DESC, block))::INT AS ranking,
    block, index_crimes,
    floor(index_crimes / sum(index_crimes) OVER (PARTITION BY calendar_year, district) * 10000 + 0.5) / 100
        AS pct_of_district
FROM blocks
QUALIFY ranking <= 10
