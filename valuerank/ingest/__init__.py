"""Data ingestion into the store: validation, full reloads, appends and merges."""
