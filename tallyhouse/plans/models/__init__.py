"""Analytical and predictive sales models: market baskets, client behaviour, demand and discount effects."""
