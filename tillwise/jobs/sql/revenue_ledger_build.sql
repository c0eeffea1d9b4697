SELECT order_item_id, order_id, customer_id, order_time, month, channel, status, product_id, quantity,
    unit_price, discount, amount::DOUBLE AS line_amount, is_net
FROM ledger
