SELECT column_name, raw_value, trim(nullif(raw_value, ''), ' ') AS typed_value,
       count(*) AS row_count
FROM raw_results UNPIVOT (raw_value FOR column_name IN (season, city, sport, event, medal))
WHERE raw_value = '' OR raw_value LIKE ' %' OR raw_value LIKE '% '
GROUP BY column_name, raw_value
