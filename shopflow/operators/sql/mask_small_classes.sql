-- In (location, payment_method) classes of fewer than 10 rows, each QI becomes its first 3 characters and '***'.
WITH sizes AS (
  SELECT location, payment_method, count(*) AS n
  FROM privacy_records
  WHERE location IS NOT NULL AND payment_method IS NOT NULL
  GROUP BY ALL
)
SELECT r.transaction_id,
       CASE WHEN s.n < 10 THEN substr(r.location, 1, 3) || '***' ELSE r.location END AS location,
       CASE WHEN s.n < 10 THEN substr(r.payment_method, 1, 3) || '***' ELSE r.payment_method END AS payment_method,
       r.customer_id, r.amount, r.is_fraud
FROM privacy_records r
LEFT JOIN sizes s USING (location, payment_method)
