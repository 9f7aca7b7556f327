SELECT * EXCLUDE (file_name, landed_at), count(*) AS copies FROM typed_results GROUP BY ALL
