"""Column expressions shared by the operators (JSON bodies, dates, text, ids, signing)."""
