-- Transaction ids on two or more rows, with row count and distinct-row count (null equals null).
WITH distinct_rows AS (
  SELECT transaction_id, user_id, "timestamp", amount, product_id, category, count(*) AS n
  FROM purchases
  GROUP BY ALL
)
SELECT transaction_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows
FROM distinct_rows
GROUP BY transaction_id
HAVING sum(n) >= 2
