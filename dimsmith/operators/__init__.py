"""DataFrame-to-DataFrame operators: cleansing, keys, joins, aggregates, loads, history and checks."""
