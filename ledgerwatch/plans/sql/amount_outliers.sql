-- uses: fenced_amounts
SELECT transaction_id, customer_id, is_fraud, amount, side, if(side = 'low', low_fence, high_fence) AS fence
FROM fenced_amounts
WHERE side IS NOT NULL
