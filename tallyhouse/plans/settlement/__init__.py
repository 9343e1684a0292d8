"""Invoice settlement (pricing, discounting and purging) in full, stepwise or incremental runs, plus audits."""
