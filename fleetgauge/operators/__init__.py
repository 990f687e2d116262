"""Reusable table operators that the reports are composed from."""
