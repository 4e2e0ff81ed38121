SELECT DISTINCT * FROM minute_bars
