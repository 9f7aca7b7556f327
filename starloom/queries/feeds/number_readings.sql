SELECT column_name, raw_value, count(*) AS row_count,
       try_cast(regexp_replace(regexp_extract(raw_value,
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1), '\..*', '.0') AS BIGINT)
           AS as_whole,
       try_cast(regexp_extract(raw_value, '^[[:space:]]*(NaN|[+-]?Infinity|'
           || '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE) AS as_double
FROM raw_athletes
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (athlete_id, birth_year, height, weight))
GROUP BY column_name, raw_value
