WITH standing AS (
    SELECT * FROM star
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, season, city, sport, event, athlete_id ORDER BY load_ts DESC, medal DESC
    ) = 1
)
SELECT year, season, city, sport, event, count(*) AS entrants,
       coalesce(list(athlete_id ORDER BY athlete_id) FILTER (medal = 'Gold'), []) AS gold_ids,
       coalesce(list(athlete_id ORDER BY athlete_id) FILTER (medal = 'Silver'), []) AS silver_ids,
       coalesce(list(athlete_id ORDER BY athlete_id) FILTER (medal = 'Bronze'), []) AS bronze_ids,
       len(gold_ids) = 1 AND len(silver_ids) = 1 AND len(bronze_ids) = 1 AS regular
FROM standing GROUP BY year, season, city, sport, event
