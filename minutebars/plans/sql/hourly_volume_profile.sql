-- include: _history
, d AS (SELECT stock_symbol, count(DISTINCT date) AS days FROM history GROUP BY 1)
SELECT h.stock_symbol, CAST(hour(h."timestamp") AS INTEGER) AS hour_of_day,
       CAST(sum(h.volume) AS BIGINT) AS volume, any_value(d.days) AS days,
       sum(h.volume) / any_value(d.days) AS avg_volume
FROM history h JOIN d USING (stock_symbol) GROUP BY 1, 2
