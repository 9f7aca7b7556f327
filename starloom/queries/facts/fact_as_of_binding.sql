WITH timed AS (
    SELECT *, row_number() OVER () AS line,
           CASE WHEN year BETWEEN 1 AND 9999 THEN make_timestamp(year, 7, 1, 0, 0, 0) END AS held_at
    FROM typed_results
)
SELECT r.* EXCLUDE (landed_at, line, held_at), a.athlete_sk, a.effective_from, a.height, a.weight
FROM timed AS r
LEFT JOIN dim_athlete AS a
  ON a.athlete_id = r.athlete_id AND a.effective_from <= r.held_at
 AND coalesce(a.effective_to, 'infinity') > r.held_at
QUALIFY row_number() OVER (
    PARTITION BY line
    ORDER BY a.effective_from DESC, a.athlete_sk DESC, a.weight DESC, a.height DESC
) = 1
