-- Row by row: location to 'Region_' + 2 characters, payment method to 'Payment', customer to 'Group_' + 2 digits.
SELECT transaction_id,
       'Region_' || substr(location, 1, 2) AS location,
       CASE WHEN payment_method IS NOT NULL THEN 'Payment' END AS payment_method,
       'Group_' || substr(CAST(customer_id AS VARCHAR), 1, 2) AS customer_id,
       amount, is_fraud
FROM privacy_records
