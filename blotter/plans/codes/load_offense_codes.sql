SELECT fields[1] AS iucr, fields[4] AS index_code
FROM (
    SELECT string_split(array_to_string(list_transform(string_split(line, '"'), lambda part, place:
        CASE WHEN (len(string_split(line, '"')) - place) % 2 = 0 THEN replace(part, ',', chr(10)) ELSE part END
    ), '"'), chr(10)) AS fields
    FROM offense_code_lines
)
