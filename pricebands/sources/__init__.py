"""Reading, ingesting, upserting and writing the price tables."""
