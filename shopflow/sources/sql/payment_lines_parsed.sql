-- Payment lines holding one JSON object, parsed by field name; a quoted number counts as an amount.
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
SELECT * FROM parsed
