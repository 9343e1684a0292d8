-- Each product's newest price at the end of every month.
-- uses: complete_prices
SELECT product_id, month_end, price_id, effective_date, unit_price
FROM (
    SELECT *, last_day(unnest(generate_series(
        date_trunc('month', effective_date), (SELECT max(effective_date) FROM complete_prices), INTERVAL 1 MONTH
    ))) AS month_end
    FROM complete_prices
)
QUALIFY row_number() OVER (
    PARTITION BY product_id, month_end ORDER BY effective_date DESC, recorded_at DESC, price_id DESC
) = 1
