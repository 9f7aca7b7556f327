SELECT trim(c_mktsegment, ' ') AS segment, year(o_orderdate)::INTEGER AS order_year,
       count(*) AS order_count, sum(o_totalprice) AS revenue
FROM orders JOIN customer ON c_custkey = o_custkey
WHERE o_orderdate IS NOT NULL AND o_orderstatus IS NOT NULL AND o_orderpriority IS NOT NULL
GROUP BY ALL
