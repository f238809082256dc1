"""DataFrame-to-DataFrame operators: events, sequences, state machines, funnels, keyed tables."""
