"""Text-corpus preparation: filters, extraction, deduplication, mixing, sharding and search on Spark."""
