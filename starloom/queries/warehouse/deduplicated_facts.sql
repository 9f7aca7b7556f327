SELECT DISTINCT * FROM fact_results
