-- include: _history
, v AS (SELECT stock_symbol, date, CAST(sum(volume) AS BIGINT) AS total_volume
        FROM history GROUP BY ALL HAVING sum(volume) IS NOT NULL),
r AS (SELECT *, CAST(count(total_volume) OVER w AS INTEGER) AS prior_days, avg(total_volume) OVER w AS avg_prior
      FROM v WINDOW w AS (PARTITION BY stock_symbol ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN avg_prior <> 0 THEN total_volume / avg_prior END AS rvol FROM r
