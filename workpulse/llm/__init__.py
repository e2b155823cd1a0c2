"""Training-data preparation over document, page and benchmark tables."""
