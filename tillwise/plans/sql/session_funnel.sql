WITH reach AS (
    SELECT bool_or(event_type = 'view') AS viewed, bool_or(event_type = 'cart') AS carted,
        bool_or(event_type = 'purchase') AS purchased
    FROM web_logs
    GROUP BY session_id
)
SELECT count(*) AS sessions, count(*) FILTER (viewed) AS view_sessions, count(*) FILTER (carted) AS cart_sessions,
    count(*) FILTER (purchased) AS purchase_sessions, cart_sessions / nullif(view_sessions, 0) AS view_to_cart,
    purchase_sessions / nullif(cart_sessions, 0) AS cart_to_purchase,
    purchase_sessions / nullif(view_sessions, 0) AS view_to_purchase,
    count(*) FILTER (purchased AND NOT carted) AS direct_sessions
FROM reach
