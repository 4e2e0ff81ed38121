WITH marked AS (
    SELECT trim(stock_symbol, ' ') AS stock_symbol, fetched_at,
           CASE WHEN NOT (regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?')
                AND coalesce(try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                             try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M')) IS NOT NULL)
                THEN "timestamp" END AS bad
    FROM minute_bars)
SELECT stock_symbol, fetched_at, count(*) AS rows, count(bad) AS bad_rows, min(bad) AS bad_text, count(bad) = 0 AS loaded
FROM marked GROUP BY stock_symbol, fetched_at
