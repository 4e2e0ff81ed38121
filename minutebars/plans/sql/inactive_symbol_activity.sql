WITH r AS (SELECT stock_symbol, count(*) AS replies FROM feed_replies GROUP BY 1),
b AS (SELECT trim(stock_symbol, ' ') AS stock_symbol, count(*) AS bar_rows, max(fetched_at) AS last_fetched_at
      FROM minute_bars GROUP BY 1)
SELECT s.stock_symbol, coalesce(r.replies, 0) AS replies, coalesce(b.bar_rows, 0) AS bar_rows, b.last_fetched_at
FROM symbol_list s LEFT JOIN r USING (stock_symbol) LEFT JOIN b USING (stock_symbol)
WHERE NOT s.active AND (coalesce(r.replies, 0) > 0 OR coalesce(b.bar_rows, 0) > 0)
