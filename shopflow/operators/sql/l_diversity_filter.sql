-- Rows of (location, payment_method) classes with at least 2 distinct non-null is_fraud values.
WITH classes AS (
  SELECT location, payment_method, count(DISTINCT is_fraud) AS d
  FROM privacy_records
  WHERE location IS NOT NULL AND payment_method IS NOT NULL
  GROUP BY ALL
)
SELECT r.*
FROM privacy_records r
JOIN classes c USING (location, payment_method)
WHERE c.d >= 2
