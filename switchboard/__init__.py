"""switchboard: Spark jobs for weekly call-centre reporting.

Raw phone-system exports (call legs, abandoned calls) are cleaned into a calls
table and an abandoned table; report jobs count volumes, abandonment rates,
waits, journeys and out-of-hours demand per report week, keep a reconciled
weekly history and check it.  Every job is a function from DataFrames to a
DataFrame, so Catalyst plans the whole chain.
"""

__all__ = ["config"]
