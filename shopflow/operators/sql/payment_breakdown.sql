-- Row count and amount total per payment method, customer, location and transaction.
WITH typed AS (
  SELECT
    nullif(transaction_id, '\N') AS transaction_id,
    nullif(customer_id, '\N') AS customer_id,
    nullif(product_id, '\N') AS product_id,
    CASE WHEN regexp_full_match(trim(nullif(amount, '\N')), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(trim(amount) AS DOUBLE) END AS amount,
    CASE WHEN regexp_full_match(nullif(transaction_time, '\N'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(transaction_time AS TIMESTAMP) END AS transaction_time,
    nullif(payment_method, '\N') AS payment_method,
    nullif(location, '\N') AS location,
    nullif(status, '\N') AS status,
    nullif(extra_1, '\N') AS extra_1, nullif(extra_2, '\N') AS extra_2, nullif(extra_3, '\N') AS extra_3,
    nullif(extra_4, '\N') AS extra_4, nullif(extra_5, '\N') AS extra_5, nullif(extra_6, '\N') AS extra_6,
    nullif(extra_7, '\N') AS extra_7, nullif(extra_8, '\N') AS extra_8, nullif(extra_9, '\N') AS extra_9
  FROM export_rows
)
SELECT payment_method, customer_id, location, transaction_id, count(*) AS row_count, sum(amount) AS total_amount
FROM typed
GROUP BY ALL
