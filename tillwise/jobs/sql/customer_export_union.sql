WITH layouts AS (
    SELECT file_name, [trim(n, '"') FOR n IN string_split(ltrim(arg_min(line_text, line_id), chr(65279)), ',')] AS h
    FROM export_lines
    WHERE feed = 'customers' AND line_no = 1
    GROUP BY file_name
)
SELECT line_id, file_name, integers[list_position(h, 'customer_id')] AS customer_id,
    texts[list_position(h, 'name')] AS name, texts[list_position(h, 'gender')] AS gender,
    texts[list_position(h, 'birth_date')] AS birth_date, texts[list_position(h, 'signup_date')] AS signup_date,
    texts[list_position(h, 'city')] AS city, texts[list_position(h, 'email')] AS email
FROM delivered_fields
JOIN layouts USING (file_name)
WHERE feed = 'customers' AND line_no > 1 AND len(texts) = len(h) AND customer_id IS NOT NULL
