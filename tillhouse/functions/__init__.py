"""Column expressions shared by the models, tests and reports."""
