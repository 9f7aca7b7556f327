WITH entrants AS (
    SELECT season, year, athlete_id, bool_or(sex = 'F') AS is_woman
    FROM star WHERE athlete_id IS NOT NULL GROUP BY ALL
),
editions AS (
    SELECT season, year, lag(year) OVER (PARTITION BY season ORDER BY year) AS previous_year
    FROM (SELECT DISTINCT season, year FROM entrants)
),
careers AS (
    SELECT season, athlete_id, list(year) AS years FROM entrants GROUP BY ALL
)
SELECT season, year, count(*) AS athletes, count(*) FILTER (is_woman) AS women,
       women / athletes AS women_share,
       count(*) FILTER (year = list_min(years)) AS newcomers, previous_year,
       count(*) FILTER (list_contains(years, previous_year)) AS returned
FROM entrants JOIN editions USING (season, year) JOIN careers USING (season, athlete_id)
GROUP BY season, year, previous_year
