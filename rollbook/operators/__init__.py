"""Domain-agnostic DataFrame operators. Each stays parallel under heavy key skew."""
