"""DataFrame operators: spatial joins, ordered deduplication, running sums and trend fitting."""
