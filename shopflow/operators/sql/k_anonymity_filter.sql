-- Rows of (location, payment_method) classes with at least 10 rows; null QIs dropped.
WITH sizes AS (
  SELECT location, payment_method, count(*) AS n
  FROM privacy_records
  WHERE location IS NOT NULL AND payment_method IS NOT NULL
  GROUP BY ALL
)
SELECT r.*
FROM privacy_records r
JOIN sizes s USING (location, payment_method)
WHERE s.n >= 10
