"""Jobs that validate the raw feeds and extracts and load them into the ten warehouse tables."""
