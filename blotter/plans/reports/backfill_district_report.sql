-- uses: load_incident_lines, load_offense_codes
WITH windowed AS (
    SELECT *, occurred_at::DATE - to_days(unnest(range(7))) AS window_start
    FROM load_incident_lines LEFT JOIN load_offense_codes USING (iucr)
), report AS (
    SELECT window_start, district, count(*) AS total_crimes,
        floor(count(*) FILTER (arrest) / count(*) * 10000 + 0.5) / 100 AS pct_arrests,
        floor(count(*) FILTER (domestic) / count(*) * 10000 + 0.5) / 100 AS pct_domestic,
        floor(count(*) FILTER (index_code = 'I') / count(*) * 10000 + 0.5) / 100 AS pct_index,
        floor(count(*) FILTER (upper(primary_type) = 'NARCOTICS') / count(*) * 10000 + 0.5) / 100 AS pct_narcotics
    FROM windowed
    GROUP BY window_start, district
)
SELECT window_start, district, concat(
    strftime(window_start, '[%Y-%m-%dT%H:%M:%S.%gZ : '),
    strftime(window_start + INTERVAL 7 DAY, '%Y-%m-%dT%H:%M:%S.%gZ] '),
    district, ' : totalCrimes=', total_crimes, ', percentageArrests=', pct_arrests,
    ', percentageDomestic=', pct_domestic, ', percentageFBI=', pct_index, ', percentageNarcotics=', pct_narcotics
) AS report_line
FROM report
