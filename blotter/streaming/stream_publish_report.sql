-- uses: stream_district_report
SELECT window_start, concat(
    strftime(window_start, '[%Y-%m-%dT%H:%M:%S.%gZ : '),
    strftime(window_end, '%Y-%m-%dT%H:%M:%S.%gZ] '),
    replace(replace(coalesce(district, 'null'), chr(13), ' '), chr(10), ' '),
    ' : totalCrimes=', total_crimes, ', percentageArrests=', pct_arrests,
    ', percentageDomestic=', pct_domestic, ', percentageFBI=', pct_index, ', percentageNarcotics=', pct_narcotics
) AS report_line
FROM stream_district_report
