WITH clean AS (
    SELECT trim(stock_symbol, ' ') AS stock_symbol,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?')
                THEN coalesce(try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                              try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M')) END AS ts,
           "open", high, low, "close", volume, fetched_at
    FROM minute_bars
),
history AS (
    SELECT stock_symbol, ts AS "timestamp", "open", high, low, "close", volume, fetched_at,
           CAST(ts AS DATE) AS date
    FROM clean WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, ts
        ORDER BY fetched_at DESC, volume DESC NULLS LAST, "close" DESC NULLS LAST,
                 "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
)
