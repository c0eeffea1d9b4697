SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary, r AS r_score, f AS f_score,
    m AS m_score, segment
FROM segmented
