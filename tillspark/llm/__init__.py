"""Training-data operators: tokenised output, scoring, filtering, de-duplication, mixing, sharding, search."""
