WITH spellings AS (
    SELECT year, season, city, count(*) AS result_rows
    FROM typed_results ANTI JOIN dim_games USING (year, season, city)
    WHERE year IS NOT NULL AND season IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT s.year, s.season, s.city, g.games_sk, s.result_rows
FROM spellings AS s
LEFT JOIN dim_games AS g
  ON g.year = s.year
 AND [nfc_normalize(lower(trim(part, ' ' || chr(9) || chr(160)))) FOR part IN [g.season, g.city]]
   = [nfc_normalize(lower(trim(part, ' ' || chr(9) || chr(160)))) FOR part IN [s.season, s.city]]
