WITH r AS (SELECT CAST(requested_at AS DATE) AS date, stock_symbol, CAST(payload AS JSON) AS body
           FROM feed_replies WHERE json_valid(payload)),
said AS (SELECT date, stock_symbol, kind, json_extract_string(body, '$."' || kind || '"') AS message
         FROM r, (VALUES ('Note'), ('Information'), ('Error Message')) k(kind)
         WHERE json_extract(body, '$."Time Series (1min)"') IS NULL)
SELECT date, kind, message, count(*) AS replies, count(DISTINCT stock_symbol) AS symbols
FROM said WHERE message IS NOT NULL GROUP BY date, kind, message
