"""Reports on settled revenue, products, prices, discounts and stock."""
