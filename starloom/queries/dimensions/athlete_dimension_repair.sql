WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY athlete_id, effective_from) - 1 AS removed_rows
    FROM dim_athlete
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, effective_from
        ORDER BY is_current DESC, effective_to DESC, athlete_sk DESC, weight DESC, height DESC
    ) = 1
),
chained AS (
    SELECT *, lead(effective_from) OVER (PARTITION BY athlete_id ORDER BY effective_from) AS ends
    FROM kept
)
SELECT athlete_sk, athlete_id, height, weight, effective_from,
       ends AS effective_to, ends IS NULL AS is_current,
       ends IS DISTINCT FROM chained.effective_to OR (ends IS NULL) <> chained.is_current AS mended,
       removed_rows
FROM chained
