-- include: _history
SELECT stock_symbol, date, count(high - low) AS ranged_bars, avg(high - low) AS mean_range,
       max(high - low) AS max_range, avg(CASE WHEN low > 0 THEN (high - low) / low END) AS mean_range_pct
FROM history GROUP BY stock_symbol, date
