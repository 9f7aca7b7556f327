SELECT * FROM fact_results
