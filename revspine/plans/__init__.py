"""Query plans: the warehouse facade, build jobs and per-query entry points."""
