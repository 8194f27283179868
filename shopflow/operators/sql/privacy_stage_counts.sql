-- Row and column counts of the input and after each stage of the suppress-then-noise release (k = 10, l = 2).
WITH classes AS (
  SELECT location, payment_method, count(*) AS n, count(DISTINCT is_fraud) AS d
  FROM privacy_records
  WHERE location IS NOT NULL AND payment_method IS NOT NULL
  GROUP BY ALL
), counts AS (
  SELECT (SELECT count(*) FROM privacy_records) AS input,
         coalesce(sum(n) FILTER (WHERE n >= 10), 0) AS k_rows,
         coalesce(sum(n) FILTER (WHERE n >= 10 AND d >= 2), 0) AS l_rows
  FROM classes
)
SELECT 'input' AS stage, 1 AS stage_order, input::BIGINT AS row_count, 6 AS column_count FROM counts
UNION ALL SELECT 'k_anonymity', 2, k_rows::BIGINT, 6 FROM counts
UNION ALL SELECT 'l_diversity', 3, l_rows::BIGINT, 6 FROM counts
UNION ALL SELECT 'released', 4, l_rows::BIGINT, 6 FROM counts
