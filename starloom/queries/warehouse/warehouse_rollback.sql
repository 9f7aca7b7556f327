WITH remaining AS (
    SELECT *, coalesce(effective_to > TIMESTAMP '2024-01-01', false) AS reopened
    FROM dim_athlete WHERE effective_from <= TIMESTAMP '2024-01-01'
)
SELECT athlete_sk, athlete_id, effective_from,
       CASE WHEN NOT reopened THEN effective_to END AS effective_to,
       is_current OR reopened AS is_current, reopened,
       (SELECT count(*) FROM fact_results AS f
        WHERE f.athlete_sk = a.athlete_sk AND f.load_ts <= TIMESTAMP '2024-01-01') AS fact_rows
FROM remaining AS a
