-- Applies the filters one after another, in every order, to every document.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, coalesce(lang, '') AS part,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
), failed AS (
    SELECT doc_id, part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           [len(words) < 200,
            100 * len(list_distinct(words)) < 50 * len(words),
            100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
            regexp_matches(text, '[#$%&*|]'),
            doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), kinds AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM failed GROUP BY ALL
), runs AS (
    SELECT part, filter_order, step, n, good, toxic,
           ascii(filter_order[step]) - 64 AS f,
           fails[ascii(filter_order[step]) - 64] AS hit,
           list_bool_or(list_transform(range(1, step), lambda s: fails[ascii(filter_order[s]) - 64])) AS gone,
           len(list_filter(fails, lambda x: x)) AS n_fails
    FROM kinds, orders, range(1, 6) AS steps(step)
), effects AS (
    SELECT part, filter_order, step::INT AS step, f,
           sum(CASE WHEN hit OR gone THEN 0 ELSE n END) AS kept,
           sum(CASE WHEN hit AND gone IS NOT TRUE THEN n ELSE 0 END) AS removed,
           sum(CASE WHEN hit AND gone THEN n ELSE 0 END) AS redundant,
           sum(CASE WHEN hit AND n_fails = 1 THEN n ELSE 0 END) AS unique_fails,
           sum(CASE WHEN hit AND gone IS NOT TRUE THEN good ELSE 0 END) AS good_lost,
           sum(CASE WHEN hit AND gone IS NOT TRUE THEN toxic ELSE 0 END) AS toxic_lost
    FROM runs GROUP BY part, filter_order, step, f
)
SELECT part, filter_order, step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, f))::BIGINT AS shapley
FROM effects
