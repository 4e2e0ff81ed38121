-- include: _history
, p AS (SELECT stock_symbol, "timestamp", "close",
               max("close") OVER (PARTITION BY stock_symbol ORDER BY "timestamp"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
        FROM history WHERE "close" > 0),
d AS (SELECT *, "close" / peak - 1 AS dd FROM p),
t AS (SELECT stock_symbol, dd AS max_drawdown, "timestamp" AS trough_timestamp, peak FROM d
      QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY dd, "timestamp") = 1)
SELECT t.stock_symbol, t.max_drawdown,
       (SELECT min(x."timestamp") FROM d x WHERE x.stock_symbol = t.stock_symbol AND x."close" = t.peak
          AND x."timestamp" <= t.trough_timestamp) AS peak_timestamp,
       t.trough_timestamp
FROM t
