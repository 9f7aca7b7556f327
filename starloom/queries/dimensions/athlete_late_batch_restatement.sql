WITH timed AS (
    SELECT * EXCLUDE (file_name), coalesce(try_strptime(
        regexp_extract(file_name, '(\d\d-\d\d-\d{4}_\d\d_\d\d)\.csv$', 1), '%d-%m-%Y_%H_%M'
    ), landed_at) AS effective_from
    FROM typed_athletes WHERE athlete_id IS NOT NULL
),
sightings AS (
    SELECT * EXCLUDE (landed_at),
           min(landed_at) OVER (PARTITION BY athlete_id, effective_from) AS known_at
    FROM timed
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
SELECT * EXCLUDE (known_at),
       lead(effective_from) OVER (PARTITION BY athlete_id ORDER BY effective_from) AS effective_to,
       effective_to IS NULL AS is_current, known_at,
       EXISTS (
           SELECT 1 FROM timed AS newer
           WHERE newer.athlete_id = own.athlete_id AND newer.effective_from > own.effective_from
             AND newer.landed_at < own.known_at
       ) AS arrived_late
FROM openings AS own
