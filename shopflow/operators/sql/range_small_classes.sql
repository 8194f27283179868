-- In (location, customer_id) classes of fewer than 10 rows: location masked, customer_id as '[min-max]'.
WITH sizes AS (
  SELECT location, customer_id, count(*) AS n, min(customer_id) AS lo, max(customer_id) AS hi
  FROM privacy_records
  WHERE location IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY location, customer_id
)
SELECT r.transaction_id,
       CASE WHEN s.n < 10 THEN substr(r.location, 1, 3) || '***' ELSE r.location END AS location,
       r.payment_method,
       CASE WHEN s.n < 10 THEN '[' || CAST(s.lo AS VARCHAR) || '-' || CAST(s.hi AS VARCHAR) || ']'
            ELSE CAST(r.customer_id AS VARCHAR) END AS customer_id,
       r.amount, r.is_fraud
FROM privacy_records r
LEFT JOIN sizes s USING (location, customer_id)
