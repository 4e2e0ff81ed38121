-- include: _top_two
, hm AS (SELECT stock_symbol, date_trunc('hour', "timestamp") AS hour, max(high) AS max_high FROM history GROUP BY 1, 2),
n AS (SELECT hm.*, row_number() OVER (PARTITION BY stock_symbol ORDER BY hour) AS position
      FROM hm, pair WHERE hm.stock_symbol IN (pair.a, pair.b))
SELECT l.position, l.hour AS label, l.max_high AS left_value, r.max_high AS right_value
FROM n l JOIN pair ON l.stock_symbol = pair.a
LEFT JOIN n r ON r.stock_symbol = pair.b AND r.position = l.position
