-- Sets of products in at least ten baskets and a thousandth of all, grown one product at a time.
-- uses: basket_items
WITH RECURSIVE occurrences(invoice_id, ids) AS (
    SELECT DISTINCT invoice_id, CAST([] AS BIGINT[]) FROM basket_items
    UNION ALL
    SELECT invoice_id, list_append(ids, product_id)
    FROM occurrences JOIN basket_items USING (invoice_id)
    WHERE len(ids) = 0 OR product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) * 1000
        >= (SELECT greatest(count(DISTINCT invoice_id), 10000) FROM basket_items)
)
SELECT array_to_string(ids, ',') AS products, CAST(len(ids) AS INTEGER) AS n_products, count(*) AS n_baskets
FROM occurrences
WHERE len(ids) > 0
GROUP BY ids
