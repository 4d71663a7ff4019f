"""DataFrame-to-DataFrame operators: the gate, dedup, reports, assertions and checks."""
