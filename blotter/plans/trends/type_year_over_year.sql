WITH monthly AS (
    SELECT date_trunc('month', occurred_at)::DATE AS counted_month, district, upper(primary_type) AS primary_type,
        count(*) AS n
    FROM incidents
    WHERE occurred_at IS NOT NULL
    GROUP BY 1, 2, 3
), grid AS (
    SELECT unnest((SELECT list(DISTINCT counted_month) FROM monthly)) AS month_start, district, primary_type
    FROM (SELECT DISTINCT district, primary_type FROM monthly)
)
SELECT month_start, grid.district, grid.primary_type,
    coalesce(sum(n) FILTER (counted_month = month_start), 0)::BIGINT AS incidents,
    coalesce(sum(n) FILTER (year(counted_month) = year(month_start)), 0)::BIGINT AS year_to_date,
    coalesce(sum(n) FILTER (year(counted_month) = year(month_start) - 1), 0)::BIGINT AS prior_year_to_date,
    100 * (year_to_date - prior_year_to_date) / nullif(prior_year_to_date, 0) AS pct_change
FROM grid LEFT JOIN monthly
    ON monthly.district IS NOT DISTINCT FROM grid.district
    AND monthly.primary_type IS NOT DISTINCT FROM grid.primary_type
    AND month(counted_month) <= month(month_start)
GROUP BY month_start, grid.district, grid.primary_type
