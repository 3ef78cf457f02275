"""Graph jobs: accounts linked by addresses, and products linked by baskets."""
