"""DataFrame-in, DataFrame-out operators (projection, joins, aggregation, quality, history...)."""
