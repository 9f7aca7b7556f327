SELECT feed, file_name, modified_at, count(*) OVER (PARTITION BY feed) AS files
FROM csv_uploads
JOIN (VALUES ('athletes'), ('games'), ('results')) AS feeds(feed)
  ON file_name GLOB (feed || '_*.csv')
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY modified_at DESC, file_name DESC) = 1
