SELECT as_of, athlete_id, athlete_sk, full_name, height, weight, effective_from,
       count(*) OVER (PARTITION BY as_of, athlete_id) AS valid_rows
FROM dim_athlete
JOIN (VALUES (TIMESTAMP '2012-07-01'), (TIMESTAMP '2019-01-01'), (TIMESTAMP '2025-12-31'))
     AS times(as_of)
  ON effective_from <= as_of AND (effective_to IS NULL OR effective_to > as_of)
WHERE athlete_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY as_of, athlete_id
    ORDER BY effective_from DESC, athlete_sk DESC, weight DESC, height DESC, full_name DESC
) = 1
