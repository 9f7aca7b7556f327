SELECT sport, CASE WHEN age BETWEEN 0 AND 119 THEN (age // 5 * 5)::INTEGER END AS age_band,
       count(*) AS results, count(*) FILTER (is_medal) AS medals,
       medals / results AS medal_rate,
       results / sum(count(*)) OVER (PARTITION BY sport) AS sport_share
FROM (SELECT *, year::BIGINT - birth_year AS age FROM star)
GROUP BY sport, age_band
