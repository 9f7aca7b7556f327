WITH members AS (
    SELECT DISTINCT *,
           (SELECT count(*) FROM fact_results AS f WHERE f.games_sk = g.games_sk) AS uses,
           [nfc_normalize(lower(trim(part, ' ' || chr(9) || chr(160)))) FOR part IN [season, city]]
               AS folded
    FROM dim_games AS g
),
kept AS (
    SELECT * FROM members
    QUALIFY row_number() OVER (
        PARTITION BY year, folded ORDER BY uses DESC, games_sk DESC, season DESC, city DESC
    ) = 1
),
retired AS (
    SELECT members.games_sk, min(kept.games_sk) AS successor
    FROM members JOIN kept USING (year, folded)
    WHERE members.games_sk NOT IN (SELECT games_sk FROM kept)
    GROUP BY members.games_sk
),
usage AS (
    SELECT coalesce(successor, games_sk) AS games_sk, count(*) AS fact_rows
    FROM fact_results LEFT JOIN retired USING (games_sk)
    GROUP BY 1
)
SELECT games_sk, year, season, city, coalesce(fact_rows, 0) AS fact_rows
FROM kept LEFT JOIN usage USING (games_sk)
