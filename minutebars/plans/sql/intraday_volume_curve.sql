-- include: _history
, minutes AS (SELECT *, hour("timestamp") * 60 + minute("timestamp") AS m FROM history),
reg AS (SELECT * FROM minutes WHERE m >= 570 AND m < 960),
day_tot AS (SELECT stock_symbol, date, sum(volume) AS dv FROM reg GROUP BY 1, 2 HAVING sum(volume) > 0),
days AS (SELECT stock_symbol, count(*) AS days FROM day_tot GROUP BY 1),
shares AS (SELECT r.stock_symbol, r.m, sum(coalesce(r.volume, 0) / d.dv) AS s
           FROM reg r JOIN day_tot d ON r.stock_symbol = d.stock_symbol AND r.date = d.date GROUP BY 1, 2),
grid AS (SELECT d.stock_symbol, d.days, g.m FROM days d, range(570, 960) g(m))
SELECT g.stock_symbol, CAST(g.m AS INTEGER) AS minute_of_day, g.days,
       coalesce(sum(s.s) OVER (PARTITION BY g.stock_symbol ORDER BY g.m
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) / g.days AS cum_volume_share
FROM grid g LEFT JOIN shares s ON s.stock_symbol = g.stock_symbol AND s.m = g.m
