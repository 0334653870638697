"""Report datasets and the per-query job functions built from the operators."""
