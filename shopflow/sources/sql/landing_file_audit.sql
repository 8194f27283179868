-- Per landing file: lines, header lines, lines of the wrong width and unusable amounts.
WITH cleaned AS (
  SELECT file_name, regexp_replace(line, '\r$', '') AS text FROM landing_lines
), judged AS (
  SELECT file_name, text, string_split(text, ',') AS f,
         list_sort(string_split(text, ',')) = ['amount', 'category', 'product_id', 'timestamp', 'transaction_id', 'user_id'] AS is_header
  FROM cleaned
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE NOT is_header AND text <> '' AND len(f) <> 6) AS wrong_width,
       count(*) FILTER (WHERE NOT is_header AND text <> '' AND len(f) = 6
                        AND NOT coalesce(regexp_full_match(f[5], '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'), false)) AS bad_amount
FROM judged
GROUP BY file_name
