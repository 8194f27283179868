-- Each usable payment as [amount, payment code, location code], -1 for unknown codes.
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
SELECT line_no, transaction_id, [f0, f1, f2] AS features FROM features
