-- include: _top_two
, a AS (SELECT h."timestamp", h."close", h.date FROM history h, pair WHERE h.stock_symbol = pair.a),
b AS (SELECT h."timestamp" AS b_timestamp, h."close" AS b_close, h.date FROM history h, pair WHERE h.stock_symbol = pair.b),
m AS (SELECT a."timestamp", a."close" AS a_close, b.b_timestamp, b.b_close
      FROM a ASOF LEFT JOIN b ON a.date = b.date AND a."timestamp" >= b.b_timestamp)
SELECT "timestamp", a_close, b_timestamp, b_close,
       CASE WHEN b_close <> 0 THEN a_close / b_close END AS ratio
FROM m
