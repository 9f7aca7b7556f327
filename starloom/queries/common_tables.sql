-- Tables that many statements share. DuckDB evaluates only those that a statement uses.
-- Statements that return hashed keys call xxh64(list of texts), which the caller has to define.
WITH RECURSIVE
-- Every field of the uploads' lines, without its quotes. Line 1 is the header.
upload_lines AS (
    SELECT file_name, line_no,
           [CASE WHEN field LIKE '"%'
                 THEN replace(regexp_replace(field, '^"((?:\\"|[^"])*)"?', '\1'), '\"', '"')
                 ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',("(?:\\"|[^"])*"?[^,]*|[^,]*)', 1)
           ] AS fields
    FROM (
        SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT file_name,
                   [line FOR line
                    IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
                    IF trim(line, ' ') <> ''] AS lines
            FROM csv_uploads
        )
    )
),
upload_headers AS (
    SELECT file_name, [lower(name) FOR name IN fields] AS header FROM upload_lines WHERE line_no = 1
),
upload_rows AS (
    SELECT * FROM upload_lines JOIN upload_headers USING (file_name) WHERE line_no > 1
),
typed_athletes AS (
    SELECT file_name, landed_at,
           try_cast(regexp_replace(regexp_extract(athlete_id,
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1), '\..*', '.0') AS BIGINT)
               AS athlete_id,
           trim(nullif(full_name, ''), ' ') AS full_name,
           trim(nullif(sex, ''), ' ') AS sex,
           try_cast(regexp_replace(regexp_extract(birth_year,
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1), '\..*', '.0') AS INTEGER)
               AS birth_year,
           try_cast(regexp_extract(height, '^[[:space:]]*(NaN|[+-]?Infinity|'
               || '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE) AS height,
           try_cast(regexp_extract(weight, '^[[:space:]]*(NaN|[+-]?Infinity|'
               || '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE) AS weight
    FROM raw_athletes
),
typed_games AS (
    SELECT file_name, landed_at,
           try_cast(regexp_replace(regexp_extract(year,
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1), '\..*', '.0') AS INTEGER)
               AS year,
           trim(nullif(season, ''), ' ') AS season,
           trim(nullif(city, ''), ' ') AS city
    FROM raw_games
),
typed_results AS (
    SELECT file_name, landed_at,
           try_cast(regexp_replace(regexp_extract(athlete_id,
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1), '\..*', '.0') AS BIGINT)
               AS athlete_id,
           try_cast(regexp_replace(regexp_extract(year,
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1), '\..*', '.0') AS INTEGER)
               AS year,
           trim(nullif(COLUMNS('^(season|city|sport|event|medal)$'), ''), ' ')
    FROM raw_results
),
waiting_files AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY modified_at, file_name) AS place,
           place = count(*) OVER (PARTITION BY feed) AS is_newest
    FROM batch_files
    JOIN (VALUES ('athletes'), ('games'), ('results')) AS feeds(feed)
      ON file_name GLOB (feed || '_*.csv')
    WHERE file_name NOT IN (SELECT file_name FROM processed_files)
),
newest_results AS (
    SELECT * FROM typed_results
    WHERE file_name IN (SELECT file_name FROM waiting_files WHERE feed = 'results' AND is_newest)
),
athletes_per_file AS (
    SELECT * FROM typed_athletes
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_name, athlete_id
        ORDER BY weight DESC, height DESC, birth_year DESC, full_name DESC, sex DESC
    ) = 1
),
newest_athletes AS (
    SELECT * FROM athletes_per_file
    WHERE file_name IN (SELECT file_name FROM waiting_files WHERE feed = 'athletes' AND is_newest)
),
latest_athletes AS (
    SELECT * EXCLUDE (file_name, landed_at) FROM typed_athletes
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id
        ORDER BY landed_at DESC, weight DESC, height DESC, birth_year DESC, full_name DESC, sex DESC
    ) = 1
),
-- The versions that the athlete feed gives when each batch counts from its landing.
landed_versions AS (
    SELECT * EXCLUDE (file_name, landed_at), landed_at AS effective_from,
           lead(landed_at) OVER (PARTITION BY athlete_id ORDER BY landed_at) AS effective_to,
           effective_to IS NULL AS is_current
    FROM (
        SELECT * FROM (
            SELECT * FROM typed_athletes
            WHERE athlete_id IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY athlete_id, landed_at
                ORDER BY weight DESC, height DESC, birth_year DESC, full_name DESC, sex DESC
            ) = 1
        )
        QUALIFY [ifnull(height, -1), ifnull(weight, -1)] IS DISTINCT FROM
                lag([ifnull(height, -1), ifnull(weight, -1)])
                OVER (PARTITION BY athlete_id ORDER BY landed_at)
    )
),
current_athlete_keys AS (
    SELECT athlete_id, athlete_sk FROM dim_athlete
    WHERE is_current AND athlete_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id ORDER BY effective_from DESC, athlete_sk DESC
    ) = 1
),
resolved_results AS (
    SELECT * FROM typed_results
    JOIN current_athlete_keys USING (athlete_id)
    JOIN (SELECT DISTINCT * FROM dim_games) USING (year, season, city)
),
owned_facts AS (
    SELECT * FROM fact_results
    LEFT JOIN (SELECT athlete_sk, min(athlete_id) AS athlete_id FROM dim_athlete GROUP BY ALL)
    USING (athlete_sk)
),
signatures AS (
    SELECT DISTINCT athlete_id, birth_year,
           nullif(nullif(lower(trim(full_name, ' ' || chr(9))), ''), 'name withheld') AS name,
           nullif(lower(trim(sex, ' ' || chr(9))), '') AS sex
    FROM dim_athlete WHERE athlete_id IS NOT NULL
),
signature_links AS (
    SELECT DISTINCT a.athlete_id AS near, b.athlete_id AS far
    FROM signatures AS a JOIN signatures AS b USING (name, sex, birth_year)
),
same_person(athlete_id, other) AS (
    SELECT DISTINCT athlete_id, athlete_id FROM signatures
    UNION
    SELECT athlete_id, far FROM same_person JOIN signature_links ON near = other
),
star AS (
    SELECT *, coalesce(medal IN ('Gold', 'Silver', 'Bronze'), false) AS is_medal
    FROM fact_results JOIN dim_athlete USING (athlete_sk) JOIN dim_games USING (games_sk)
)
