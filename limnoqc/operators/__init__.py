"""Domain-agnostic DataFrame operators that keep partitions balanced on skewed keys."""
