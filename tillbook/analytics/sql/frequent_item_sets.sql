WITH RECURSIVE contents AS ${basket_items},
support AS (SELECT greatest(3, (count(DISTINCT basket) + 9999) // 10000) AS needed FROM contents),
held(basket, item_ids, last_item, set_size, baskets) AS (
    SELECT basket, item_id::TEXT, item_id, 1, count(*) OVER (PARTITION BY item_id) FROM contents
    UNION ALL
    SELECT held.basket, item_ids || ',' || item_id, item_id, set_size + 1,
           count(*) OVER (PARTITION BY item_ids, item_id)
    FROM held JOIN contents ON contents.basket = held.basket AND item_id > last_item
    WHERE baskets >= (SELECT needed FROM support)
)
SELECT DISTINCT item_ids, set_size, baskets FROM held WHERE set_size > 1 AND baskets >= (SELECT needed FROM support)
