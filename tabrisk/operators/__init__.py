"""Table-agnostic DataFrame operators that take their columns and rules as parameters."""
