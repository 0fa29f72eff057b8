"""DataFrame operators: analytics, joins and sets, quality, reshaping,
ordering, sequences and text statistics."""
