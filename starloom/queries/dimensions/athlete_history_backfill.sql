WITH sightings AS (
    SELECT * EXCLUDE (file_name, landed_at), date_trunc('second', landed_at) AS effective_from
    FROM typed_athletes
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, effective_from
        ORDER BY weight DESC, height DESC, birth_year DESC, full_name DESC, sex DESC
    ) = 1
),
openings AS (
    SELECT * FROM sightings
    QUALIFY [ifnull(height, -1), ifnull(weight, -1)] IS DISTINCT FROM
            lag([ifnull(height, -1), ifnull(weight, -1)])
            OVER (PARTITION BY athlete_id ORDER BY effective_from)
)
SELECT xxh64([athlete_id::VARCHAR, strftime(effective_from, '%Y-%m-%d %H:%M:%S')]) AS athlete_sk, *,
       lead(effective_from) OVER (PARTITION BY athlete_id ORDER BY effective_from) AS effective_to,
       effective_to IS NULL AS is_current
FROM openings
