WITH feeds(feed, names) AS (VALUES
    ('athletes', ['athlete_id', 'full_name', 'sex', 'birth_year', 'height', 'weight']),
    ('games', ['year', 'season', 'city']),
    ('results', ['athlete_id', 'year', 'season', 'city', 'sport', 'event', 'medal'])
),
files AS (
    SELECT file_name, feed, coalesce(names, []) AS required, coalesce(header, []) AS header
    FROM csv_uploads
    LEFT JOIN upload_headers USING (file_name)
    LEFT JOIN feeds ON file_name GLOB (feed || '_*.csv')
),
shapes AS (
    SELECT file_name, count(*) AS lines,
           count(*) FILTER (len(fields) < len(header)) AS too_short,
           count(*) FILTER (len(fields) > len(header)) AS too_long
    FROM upload_rows GROUP BY ALL
)
SELECT file_name, feed,
       CASE WHEN feed IS NULL THEN 'unknown_feed'
            WHEN header = [] THEN 'empty'
            WHEN list_sort([name FOR name IN header IF list_contains(required, name)])
                 <> list_sort(required) THEN 'bad_header'
            WHEN lines IS NULL THEN 'no_rows'
            ELSE 'ok' END AS status,
       coalesce(array_to_string(
           [name FOR name IN required IF NOT list_contains(header, name)], ','
       ), '') AS missing_columns,
       coalesce(array_to_string(
           [name FOR name IN header IF NOT list_contains(required, name)], ','
       ), '') AS extra_columns,
       coalesce(lines, 0) AS data_lines,
       coalesce(too_short, 0) AS short_lines,
       coalesce(too_long, 0) AS long_lines
FROM files LEFT JOIN shapes USING (file_name)
