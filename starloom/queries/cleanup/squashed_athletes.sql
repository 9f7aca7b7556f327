WITH repaired AS (
    SELECT * FROM dim_athlete
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, effective_from
        ORDER BY is_current DESC, effective_to DESC, athlete_sk DESC, weight DESC, height DESC,
                 birth_year DESC, full_name DESC, sex DESC
    ) = 1
),
kept AS (
    SELECT * EXCLUDE (effective_to, is_current) FROM repaired
    QUALIFY (ifnull(height, -1), ifnull(weight, -1), full_name, sex, birth_year) IS DISTINCT FROM
            lag((ifnull(height, -1), ifnull(weight, -1), full_name, sex, birth_year))
            OVER (PARTITION BY athlete_id ORDER BY effective_from)
),
retired AS (
    SELECT r.athlete_sk, min(k.athlete_sk) AS successor
    FROM repaired AS r
    ASOF JOIN kept AS k ON k.athlete_id = r.athlete_id AND r.effective_from >= k.effective_from
    WHERE r.athlete_sk NOT IN (SELECT athlete_sk FROM kept)
    GROUP BY r.athlete_sk
),
usage AS (
    SELECT coalesce(successor, athlete_sk) AS athlete_sk, count(*) AS fact_rows
    FROM fact_results LEFT JOIN retired USING (athlete_sk)
    GROUP BY 1
)
SELECT kept.*,
       lead(effective_from) OVER (PARTITION BY athlete_id ORDER BY effective_from) AS effective_to,
       effective_to IS NULL AS is_current,
       coalesce(fact_rows, 0) AS fact_rows
FROM kept LEFT JOIN usage USING (athlete_sk)
