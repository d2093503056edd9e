"""Models trained on the catalog and the rental history."""
