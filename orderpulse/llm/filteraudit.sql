-- What five text filters remove per source, order and step (DuckDB).
WITH docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body FROM documents
), worded AS (
    SELECT *, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM docs
), flagged AS (
    SELECT w.doc_id, part, quality = 1 AS good, toxic = 1 AS toxic, map {
        'A': len(words) < 50,
        'B': 100 * len(list_distinct(words)) < 65 * len(words),
        'C': 100 * len(regexp_replace(body, '[^A-Z]', '', 'g')) > 5 * len(body),
        'D': regexp_matches(body, '[#$%&*|]'),
        'E': w.doc_id > min(w.doc_id) OVER (PARTITION BY body)} AS fails
    FROM worded AS w LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps AS (
    SELECT filter_order, s.step, filter_order[s.step] AS letter, string_split(filter_order[1:s.step - 1], '') AS earlier
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step) AS s
), kinds AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM flagged GROUP BY ALL
), judged AS (
    SELECT part, filter_order, step, letter, n, good, toxic, fails[letter] AS fails_it,
        len(list_filter(earlier, lambda x: x <> '' AND fails[x])) > 0 AS gone,
        len(list_filter(map_values(fails), lambda x: x)) = 1 AS once
    FROM kinds, steps
), counted AS (
    SELECT part, filter_order, step, letter,
        coalesce(sum(n) FILTER (NOT gone AND NOT fails_it), 0)::BIGINT AS kept,
        coalesce(sum(n) FILTER (NOT gone AND fails_it), 0)::BIGINT AS removed,
        coalesce(sum(n) FILTER (gone AND fails_it), 0)::BIGINT AS redundant,
        coalesce(sum(n) FILTER (fails_it AND once), 0)::BIGINT AS unique_fails,
        coalesce(sum(good) FILTER (NOT gone AND fails_it), 0)::BIGINT AS good_lost,
        coalesce(sum(toxic) FILTER (NOT gone AND fails_it), 0)::BIGINT AS toxic_lost
    FROM judged GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
