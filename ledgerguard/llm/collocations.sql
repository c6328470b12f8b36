-- The phrases of each language whose words most exceed chance together, from every phrase of one to five words.
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
words AS (SELECT lang, list_filter(string_split_regex(piece, '[\x20\x09]+'), lambda w: w <> '') AS w FROM pieces),
totals AS (SELECT lang, sum(len(w))::BIGINT AS n FROM words GROUP BY lang),
starts AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words),
phrases AS (SELECT lang, w[i:i + k - 1] AS p FROM starts, (SELECT unnest(range(1, 6)) AS k) WHERE i + k - 1 <= len(w)),
counts AS (SELECT lang, p, count(*) AS a FROM phrases GROUP BY ALL HAVING count(*) >= 100),
cuts AS (SELECT *, unnest(range(1, len(p))) AS k FROM counts WHERE len(p) > 1),
scored AS (
  SELECT c.lang, c.p, c.a, x.a AS l, y.a AS r, n, k, ((1000::HUGEINT * c.a * n) // (x.a::HUGEINT * y.a))::BIGINT AS score
  FROM cuts c JOIN counts x ON x.lang = c.lang AND x.p = c.p[1:k] JOIN counts y ON y.lang = c.lang AND y.p = c.p[k + 1:]
  JOIN totals t ON t.lang = c.lang
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.p ORDER BY score, k) = 1),
kept AS (
  SELECT * FROM scored s WHERE NOT EXISTS (
    SELECT 1 FROM counts b WHERE b.lang = s.lang AND len(b.p) > len(s.p) AND 100 * b.a >= 100 * s.a
      AND contains(' ' || array_to_string(b.p, ' ') || ' ', ' ' || array_to_string(s.p, ' ') || ' ')))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM (SELECT *, array_to_string(p, ' ') AS phrase FROM kept) QUALIFY rank <= 2000
