SELECT customer_id, 'buyer_only' AS side FROM buyers ANTI JOIN registered USING (customer_id)
UNION ALL
SELECT customer_id, 'master_only' FROM registered ANTI JOIN buyers USING (customer_id)
