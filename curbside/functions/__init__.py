"""Column expressions for CSV parsing, type inference, money, labels and wall-clock time."""
