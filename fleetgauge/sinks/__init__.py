"""Sinks: versioned merge tables and report exports."""
