"""Query plans: the analytics queries and the feed reports."""
