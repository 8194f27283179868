-- Brute force over all pairs: each payment's 5 nearest, itself first, then by distance to 9 places and line_no.
WITH checked AS (
  SELECT line_no, coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS ok,
         CASE WHEN coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) THEN line ELSE '{}' END AS line
  FROM payment_lines
), parsed AS (
  SELECT line_no,
         line ->> '$.transaction_id' AS transaction_id,
         CASE WHEN json_type(line, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(line ->> '$.amount' AS DOUBLE)
              WHEN json_type(line, '$.amount') = 'VARCHAR'
                   AND regexp_full_match(line ->> '$.amount', '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                THEN CAST(trim(line ->> '$.amount') AS DOUBLE)
         END AS amount,
         line ->> '$.payment_method' AS payment_method,
         line ->> '$.location' AS location
  FROM checked
  WHERE ok
)
, features AS (
  SELECT line_no, transaction_id, amount AS f0,
         CASE payment_method WHEN 'credit_card' THEN 0.0 WHEN 'debit_card' THEN 1.0 WHEN 'paypal' THEN 2.0 ELSE -1.0 END AS f1,
         CASE location WHEN 'US' THEN 0.0 WHEN 'UK' THEN 1.0 WHEN 'CA' THEN 2.0 WHEN 'DE' THEN 3.0 WHEN 'AU' THEN 4.0
                       WHEN 'FR' THEN 5.0 WHEN 'CN' THEN 6.0 WHEN 'BR' THEN 7.0 WHEN 'RU' THEN 8.0 ELSE -1.0 END AS f2
  FROM parsed
  WHERE amount IS NOT NULL AND NOT isnan(amount)
)
, moments AS (
  SELECT avg(f0) AS m0, CASE WHEN stddev_pop(f0) > 0 THEN stddev_pop(f0) ELSE 1 END AS s0,
         avg(f1) AS m1, CASE WHEN stddev_pop(f1) > 0 THEN stddev_pop(f1) ELSE 1 END AS s1,
         avg(f2) AS m2, CASE WHEN stddev_pop(f2) > 0 THEN stddev_pop(f2) ELSE 1 END AS s2
  FROM features
), scaled AS (
  SELECT line_no, transaction_id, f0, f1, f2, (f0 - m0) / s0 AS a, (f1 - m1) / s1 AS p, (f2 - m2) / s2 AS c
  FROM features, moments
)
, pairs AS (
  SELECT i.line_no, j.line_no AS neighbor_line_no, j.transaction_id AS neighbor_id,
         CASE WHEN i.line_no = j.line_no THEN 0.0
              ELSE sqrt((i.a - j.a) * (i.a - j.a) + (i.p - j.p) * (i.p - j.p) + (i.c - j.c) * (i.c - j.c)) END AS distance
  FROM scaled i, scaled j
), knn AS (
  SELECT line_no, rank, neighbor_line_no, neighbor_id, distance
  FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY line_no
                   ORDER BY (line_no <> neighbor_line_no), round(distance, 9), neighbor_line_no) AS INTEGER) AS rank
    FROM pairs
  )
  WHERE rank <= 5
)
SELECT * FROM knn
