-- Pairs of products in at least three baskets, by brute force.
-- uses: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_baskets, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT invoice_id) FROM basket_items) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 3
