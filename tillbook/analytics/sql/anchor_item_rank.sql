WITH RECURSIVE links AS (
    SELECT unnest([item_a, item_b]) AS source, unnest([item_b, item_a]) AS target, baskets_both
    FROM ${items_bought_together}
),
shares AS (
    SELECT source, target, baskets_both / sum(baskets_both) OVER (PARTITION BY source) AS share,
           count(DISTINCT source) OVER () AS items
    FROM links
),
scores(step, item_id, neighbour_count, score) AS (
    SELECT 0, source, count(*), 1 / max(items) FROM shares GROUP BY source
    UNION ALL
    SELECT step + 1, target, count(*), 0.15 / max(items) + 0.85 * sum(score * share)
    FROM scores JOIN shares ON source = item_id
    WHERE step < 20
    GROUP BY step, target
)
SELECT item_id, neighbour_count, score FROM scores WHERE step = 20
