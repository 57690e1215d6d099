"""Models trained on the tables, each with its own evaluation method."""
