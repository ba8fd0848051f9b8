"""Reusable DataFrame operators: encoding, frequency and two-way tables, comparisons."""
