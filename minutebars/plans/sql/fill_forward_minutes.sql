-- include: _history
, m AS (SELECT *, hour("timestamp") * 60 + minute("timestamp") AS mod FROM history),
days AS (SELECT DISTINCT stock_symbol, date FROM m WHERE mod >= 570 AND mod < 960),
grid AS (SELECT d.stock_symbol, d.date,
                CAST(d.date AS TIMESTAMP) + INTERVAL 570 MINUTE + to_minutes(CAST(g.i AS BIGINT)) AS "timestamp"
         FROM days d, range(0, 390) g(i)),
j AS (SELECT g.stock_symbol, g."timestamp", h."timestamp" IS NULL AS filled, h.volume,
             (SELECT arg_max(x."close", x."timestamp") FROM history x
              WHERE x.stock_symbol = g.stock_symbol AND x.date = g.date AND x."timestamp" <= g."timestamp"
                AND x."close" IS NOT NULL) AS "close"
      FROM grid g LEFT JOIN history h ON h.stock_symbol = g.stock_symbol AND h."timestamp" = g."timestamp")
SELECT stock_symbol, "timestamp", filled, "close", CASE WHEN filled THEN 0 ELSE volume END AS volume FROM j
