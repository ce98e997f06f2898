"""DataFrame operators over trip records: filters, features, joins and reports."""
