SELECT city, sex, count(*) AS results, count(*) FILTER (is_medal) AS medals,
       min(year) AS first_year, max(year) AS last_year
FROM star GROUP BY ALL
