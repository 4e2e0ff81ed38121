-- include: _history
, v AS (SELECT stock_symbol, date, CAST(sum(volume) AS BIGINT) AS total_volume
        FROM history GROUP BY ALL HAVING sum(volume) IS NOT NULL),
r AS (SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY total_volume DESC, stock_symbol) AS INTEGER) AS rank,
             stock_symbol, total_volume FROM v)
SELECT * FROM r WHERE rank <= 3
