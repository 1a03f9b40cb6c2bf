-- Every delivered CSV file as its list of headers and its list of records.
WITH parsed AS (
    SELECT delivery_id, file_path, lower(string_split(file_path, '/')[-1]) AS file_name,
           [
               if(line = '', [], [
                   if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                   FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
               ])
               FOR line IN regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')
           ] AS lines
    FROM delivered_files
    WHERE file_path LIKE '%.csv'
)
SELECT delivery_id, file_path, file_name, lines[1] AS headers, [line FOR line IN lines[2:] IF len(line) > 0] AS records
FROM parsed
