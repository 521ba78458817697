-- Campaign ids listed by each landed campaign-list response, in array order.
SELECT request_id, CAST(i AS INTEGER) AS position,
       json_extract_string(body, '$.campaigns[' || i || '].id') AS campaign_id
FROM api_calls, range(CAST(json_array_length(body, '$.campaigns') AS BIGINT)) t(i)
WHERE endpoint = 'campaigns' AND body IS NOT NULL
