-- include: _history
, moves AS (
    SELECT stock_symbol, date, lag("timestamp") OVER d AS t0, "timestamp" AS t1, "close" / lag("close") OVER d - 1 AS ret
    FROM history WHERE "close" > 0 WINDOW d AS (PARTITION BY stock_symbol, date ORDER BY "timestamp")
), anchor AS (
    SELECT stock_symbol FROM history GROUP BY stock_symbol ORDER BY count(*) DESC, stock_symbol LIMIT 1
), own AS (SELECT * FROM moves WHERE t0 IS NOT NULL AND stock_symbol = (FROM anchor)),
others AS (SELECT * FROM moves WHERE t0 IS NOT NULL AND stock_symbol <> (FROM anchor)),
pairs AS (
    SELECT o.date, o.stock_symbol, count(*) AS "overlaps", sum(o.ret * a.ret) AS product
    FROM others o JOIN own a ON o.date = a.date AND o.t0 < a.t1 AND a.t0 < o.t1 GROUP BY ALL
)
SELECT o.date, o.stock_symbol, coalesce(any_value("overlaps"), 0) AS "overlaps",
       coalesce(any_value(product), 0) / nullif(sqrt(sum(o.ret * o.ret) * any_value(a.squares)), 0) AS correlation
FROM others o JOIN (SELECT date, sum(ret * ret) AS squares FROM own GROUP BY date) a USING (date)
LEFT JOIN pairs USING (date, stock_symbol)
GROUP BY o.date, o.stock_symbol
