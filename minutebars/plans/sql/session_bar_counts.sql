-- include: _history
, s AS (SELECT *, hour("timestamp") * 60 + minute("timestamp") AS m FROM history)
SELECT stock_symbol, date,
       count(*) FILTER (WHERE m < 570) AS pre_bars,
       count(*) FILTER (WHERE m >= 570 AND m < 960) AS regular_bars,
       count(*) FILTER (WHERE m >= 960) AS post_bars,
       CAST(coalesce(sum(volume) FILTER (WHERE m < 570), 0) AS BIGINT) AS pre_volume,
       CAST(coalesce(sum(volume) FILTER (WHERE m >= 570 AND m < 960), 0) AS BIGINT) AS regular_volume,
       CAST(coalesce(sum(volume) FILTER (WHERE m >= 960), 0) AS BIGINT) AS post_volume
FROM s GROUP BY stock_symbol, date
