-- Per (location, payment_method) class: size, distinct is_fraud and amount values, and the k = 10, l = 2 checks.
SELECT location, payment_method, count(*) AS row_count,
       count(DISTINCT is_fraud) AS distinct_fraud, count(DISTINCT amount) AS distinct_amounts,
       count(*) >= 10 AS meets_k, count(DISTINCT is_fraud) >= 2 AS meets_l
FROM privacy_records
WHERE location IS NOT NULL AND payment_method IS NOT NULL
GROUP BY ALL
