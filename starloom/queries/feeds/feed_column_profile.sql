WITH texts AS (
    SELECT 'athletes' AS feed, * FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_athletes)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (athlete_id, full_name, sex, birth_year, height, weight)
    )
    UNION ALL
    SELECT 'games', * FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_games)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (year, season, city))
    UNION ALL
    SELECT 'results', * FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_results)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (athlete_id, year, season, city, sport, event, medal)
    )
),
cells AS (
    SELECT *, CASE WHEN column_name IN ('athlete_id', 'year', 'birth_year', 'height', 'weight')
                   THEN try_cast(cell AS DOUBLE) END AS number
    FROM texts
)
SELECT feed, file_name, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE cell END) AS distinct_count,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value
FROM cells GROUP BY ALL
