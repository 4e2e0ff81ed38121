WITH c AS (SELECT trim(stock_symbol, ' ') AS stock_symbol, count(*) AS est_rows FROM minute_bars GROUP BY 1)
SELECT stock_symbol, est_rows, est_rows / (SELECT count(*) FROM minute_bars) AS est_share
FROM c WHERE est_rows / (SELECT count(*) FROM minute_bars) >= 0.05
