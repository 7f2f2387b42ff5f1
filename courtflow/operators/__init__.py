"""DataFrame-to-DataFrame steps: cleaning, aggregation, joins, tree walks, merges."""
