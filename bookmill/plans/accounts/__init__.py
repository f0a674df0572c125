"""Account reports on stored payments: totals, histories and networks."""
