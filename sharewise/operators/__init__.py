"""DataFrame-to-DataFrame operators: totals, rules, apportioning, ranking."""
