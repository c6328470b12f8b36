-- What each of five filters removes from each language, in every order: one bit per filter and document, then sums.
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
words AS (SELECT doc_id, list_filter(string_split_regex(text, '[\x20\x09-\x0D]+'), lambda w: w <> '') AS w FROM texts),
fails AS (
  SELECT t.part,
    CASE WHEN len(w) < 100 THEN 1 ELSE 0 END
    + CASE WHEN 100 * len(list_distinct(w)) < 80 * len(w) THEN 2 ELSE 0 END
    + CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text) THEN 4 ELSE 0 END
    + CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 8 ELSE 0 END
    + CASE WHEN t.doc_id > min(t.doc_id) OVER (PARTITION BY text) THEN 16 ELSE 0 END AS f,
    coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
  FROM texts t JOIN words USING (doc_id) LEFT JOIN labels l USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x, unnest([1, 2, 4, 8, 16]) AS bit),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, [a.bit, b.bit, c.bit, d.bit, e.bit] AS bits
  FROM letters a JOIN letters b ON a.x <> b.x JOIN letters c ON c.x NOT IN (a.x, b.x)
  JOIN letters d ON d.x NOT IN (a.x, b.x, c.x) JOIN letters e ON e.x NOT IN (a.x, b.x, c.x, d.x)),
steps AS (
  SELECT filter_order, step, bits[step] AS own, coalesce(list_sum(bits[1:step - 1]), 0)::INT AS before
  FROM orders, (SELECT unnest(range(1, 6)) AS step)),
groups AS (SELECT part, f, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM fails GROUP BY ALL),
counted AS (
  SELECT part, filter_order, step::INT AS step, own,
    coalesce(sum(n) FILTER (f & (before | own) = 0), 0)::BIGINT AS kept,
    coalesce(sum(n) FILTER (f & own > 0 AND f & before = 0), 0)::BIGINT AS removed,
    coalesce(sum(n) FILTER (f & own > 0 AND f & before > 0), 0)::BIGINT AS redundant,
    coalesce(sum(n) FILTER (f = own), 0)::BIGINT AS unique_fails,
    coalesce(sum(good) FILTER (f & own > 0 AND f & before = 0), 0)::BIGINT AS good_lost,
    coalesce(sum(toxic) FILTER (f & own > 0 AND f & before = 0), 0)::BIGINT AS toxic_lost
  FROM groups, steps GROUP BY ALL)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley FROM counted
