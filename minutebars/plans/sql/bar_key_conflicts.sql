-- include: _history
SELECT stock_symbol, ts AS "timestamp",
       count(DISTINCT ("open", high, low, "close", volume)) AS versions,
       count(DISTINCT fetched_at) AS downloads, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at, min(volume) AS min_volume, max(volume) AS max_volume
FROM clean WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT ("open", high, low, "close", volume)) >= 2
