-- include: _history
, tagged AS (
    SELECT m.*, CASE
        WHEN NOT coalesce(regexp_full_match(m."timestamp", '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?')
                 AND coalesce(try_strptime(replace(m."timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                              try_strptime(replace(m."timestamp", 'T', ' '), '%Y-%m-%d %H:%M')) IS NOT NULL, false)
            THEN 'bad_timestamp'
        WHEN "open" IS NULL OR high IS NULL OR low IS NULL OR "close" IS NULL THEN 'null_price'
        WHEN volume IS NULL THEN 'null_volume'
        WHEN "open" <= 0 OR high <= 0 OR low <= 0 OR "close" <= 0 THEN 'nonpositive_price'
        WHEN high < low OR high < "open" OR high < "close" OR low > "open" OR low > "close" THEN 'inconsistent'
        WHEN volume < 0 THEN 'negative_volume' END AS reason
    FROM minute_bars m)
SELECT * FROM tagged WHERE reason IS NOT NULL
