"""DataFrame-to-DataFrame operators: settlement, curves, model feed, checks and reports."""
