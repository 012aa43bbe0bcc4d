"""The analyses, one module per theme, each a function of the table bundle."""
