-- Revenue and buyers at four levels of place.
-- uses: settle_invoices, load_clients
SELECT level, if(level >= 1, coalesce(g.region, '(unknown)'), '(all)') AS region,
       if(level >= 2, coalesce(g.state, '(unknown)'), '(all)') AS state,
       if(level >= 3, coalesce(g.city, '(unknown)'), '(all)') AS city,
       count(*) AS n_invoices, count(DISTINCT client_id) AS n_clients,
       sum(amount) AS gross_amount, sum(total_amount) AS net_amount
FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM settle_invoices)
LEFT JOIN load_clients USING (client_id)
LEFT JOIN load_geography g USING (postal_code)
GROUP BY ALL
