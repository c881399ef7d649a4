-- Messages of the three topics whose payload is not a JSON object.
SELECT topic, "partition", "offset", decode(value) AS value_text
FROM (SELECT * FROM log_records UNION ALL SELECT * FROM sale_records UNION ALL SELECT * FROM order_records)
WHERE value IS NULL OR NOT json_valid(decode(value)) OR json_type(decode(value)) <> 'OBJECT'
