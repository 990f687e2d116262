"""The reports: parameterised functions from tables to a lazy result DataFrame."""
