"""Reading source tables, parsing delivered CSV lines, and storing tables."""
