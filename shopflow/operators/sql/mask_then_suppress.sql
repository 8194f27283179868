-- Mask the QIs of classes under 10 rows, then keep rows whose masked class has at least 10 rows.
WITH sizes AS (
  SELECT location, payment_method, count(*) AS n
  FROM privacy_records
  WHERE location IS NOT NULL AND payment_method IS NOT NULL
  GROUP BY ALL
), masked AS (
  SELECT r.transaction_id,
         CASE WHEN s.n < 10 THEN substr(r.location, 1, 3) || '***' ELSE r.location END AS location,
         CASE WHEN s.n < 10 THEN substr(r.payment_method, 1, 3) || '***' ELSE r.payment_method END AS payment_method,
         r.customer_id, r.amount, r.is_fraud
  FROM privacy_records r
  JOIN sizes s USING (location, payment_method)
)
SELECT * FROM masked
WHERE (location, payment_method) IN (
  SELECT (location, payment_method) FROM masked GROUP BY location, payment_method HAVING count(*) >= 10
)
