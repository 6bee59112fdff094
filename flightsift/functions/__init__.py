"""Column expressions shared by the operators: keyed randomness and distribution tails."""
