-- Every message decoded as a JSON transaction into six columns; anything but one object gives nulls.
WITH texts AS (
  SELECT *, try(decode(value)) AS v FROM topic_messages
), decoded AS (
  SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS ok
  FROM texts
), safe AS (
  SELECT *, CAST(CASE WHEN ok THEN v ELSE '{}' END AS JSON) AS j FROM decoded
), fields AS (
  SELECT *,
         j ->> '$.transaction_id' AS d_transaction_id,
         j ->> '$.user_id' AS d_user_id,
         j ->> '$.product_id' AS d_product_id,
         j ->> '$.category' AS d_category,
         CASE WHEN json_type(j, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(j ->> '$.amount' AS DOUBLE) END AS d_amount,
         j ->> '$.timestamp' AS d_timestamp
  FROM safe
)
SELECT d_transaction_id AS transaction_id, d_user_id AS user_id, d_product_id AS product_id, d_category AS category, d_amount AS amount, d_timestamp AS "timestamp" FROM fields
