WITH clean AS (
    SELECT trim(stock_symbol, ' ') AS stock_symbol,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?')
                THEN coalesce(try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                              try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M')) END AS ts,
           "open", high, low, "close", volume, fetched_at
    FROM minute_bars
    WHERE fetched_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
