"""DataFrame operators: filters and projections, joins, aggregations, reshaping and the business calendar."""
