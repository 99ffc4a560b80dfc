"""Column expressions for calendar attributes, number and text parsing, and trip validation."""
