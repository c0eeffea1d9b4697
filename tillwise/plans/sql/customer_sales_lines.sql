SELECT order_item_id, customer_id, month, channel, is_net, category, amount::DOUBLE AS line_amount,
    gender, age, age_group, city
FROM ledger
LEFT JOIN registered USING (customer_id)
