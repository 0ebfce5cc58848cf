"""Column expressions shared by the operators: missing values, dates, JSON envelopes."""
