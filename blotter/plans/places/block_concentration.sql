WITH ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(n) OVER busiest - n AS above,
        sum(n) OVER (PARTITION BY primary_type) AS total, count(*) OVER (PARTITION BY primary_type) AS blocks
    FROM (
        SELECT upper(primary_type) AS primary_type, block, count(*) AS n
        FROM incidents
        WHERE block IS NOT NULL
        GROUP BY 1, 2
    )
    WINDOW busiest AS (PARTITION BY primary_type ORDER BY n DESC, block)
)
SELECT primary_type, total::BIGINT AS incidents, blocks, count(*) FILTER (2 * above < total) AS blocks_for_half,
    max(n) / total AS top_block_share, sum((blocks + 1 - 2 * place) * n) / (blocks * total) AS gini
FROM ranked
GROUP BY primary_type, total, blocks
