-- uses: chosen_yearly_files
WITH compared AS (
    SELECT f.delivery_id, f.year, f.headers, b.headers AS baseline,
           [h FOR h IN b.headers IF NOT list_contains(f.headers, h)] AS lost,
           if(b.headers IS NULL, NULL, [h FOR h IN f.headers IF NOT list_contains(b.headers, h)]) AS gained
    FROM chosen_yearly_files f
    LEFT JOIN chosen_yearly_files b ON b.delivery_id = f.delivery_id AND b.year = 2019
)
SELECT delivery_id, year, len(headers)::INTEGER AS column_count, headers = baseline AS same_as_2019,
       if(len(lost) = 0, 'None', array_to_string(lost, ', ')) AS missing_columns,
       if(len(gained) = 0, 'None', array_to_string(gained, ', ')) AS additional_columns
FROM compared
