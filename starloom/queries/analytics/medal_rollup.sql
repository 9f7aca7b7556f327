SELECT ['games_sport', 'games', 'sport', 'total'][grouping(year, sport) + 1] AS level,
       year, season, city, sport, count(*) AS results, count(DISTINCT athlete_id) AS athletes,
       count(*) FILTER (medal = 'Gold') AS gold,
       count(*) FILTER (medal = 'Silver') AS silver,
       count(*) FILTER (medal = 'Bronze') AS bronze
FROM star
GROUP BY GROUPING SETS ((year, season, city, sport), (year, season, city), (sport), ())
