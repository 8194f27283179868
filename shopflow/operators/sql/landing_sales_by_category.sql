-- Sales total and row count per category field of the landing table.
WITH cleaned AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM landing_lines
), fields AS (
  SELECT file_name, line_no, string_split(text, ',') AS f FROM cleaned WHERE text <> ''
), landed AS (
  SELECT
    CASE WHEN f[1] NOT IN ('', '\N') THEN f[1] END AS transaction_id,
    CASE WHEN f[2] NOT IN ('', '\N') THEN f[2] END AS user_id,
    CASE WHEN f[3] NOT IN ('', '\N') THEN f[3] END AS product_id,
    CASE WHEN f[4] NOT IN ('', '\N') THEN f[4] END AS category,
    CASE WHEN f[5] NOT IN ('', '\N') THEN TRY_CAST(f[5] AS DOUBLE) END AS amount,
    CASE WHEN f[6] NOT IN ('', '\N') THEN f[6] END AS "timestamp"
  FROM fields
)
SELECT category, sum(amount) AS total_sales, count(*) AS rows FROM landed GROUP BY ALL
