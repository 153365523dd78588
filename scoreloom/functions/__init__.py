"""Column expressions for text cleaning, numeric operations, derived names, and result and grade rules."""
