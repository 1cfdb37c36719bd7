"""Market data queries, organised by subject area.

Each query takes a session, a `Source` and keyword parameters, and returns a DataFrame. A query that depends on
another also accepts the upstream result, so a stored or customised table can be substituted. The `.sql` file
of the same name is an independent implementation of the same query; see `hubspread.definitions`.
"""
