"""Column expressions shared by scores, marts and monitors."""
