-- include: _history
, v AS (SELECT stock_symbol, date, CAST(sum(volume) AS BIGINT) AS total_volume FROM history GROUP BY ALL),
t AS (SELECT date, CAST(sum(total_volume) AS BIGINT) AS day_volume FROM v GROUP BY date)
SELECT v.stock_symbol, v.date, v.total_volume, t.day_volume,
       CASE WHEN t.day_volume <> 0 THEN v.total_volume / t.day_volume END AS share
FROM v JOIN t USING (date)
