"""Where data comes from and goes to: stored tables, landed archives,
snapshots and ad hoc SQL."""
