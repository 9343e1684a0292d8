-- Each product's newest price.
-- uses: complete_prices
SELECT product_id, price_id, effective_date, unit_price, count(*) OVER product AS n_prices,
       count(*) FILTER (CAST(recorded_at AS DATE) > effective_date) OVER product AS n_backdated
FROM complete_prices
WINDOW product AS (PARTITION BY product_id)
QUALIFY row_number() OVER (product ORDER BY effective_date DESC, recorded_at DESC, price_id DESC) = 1
