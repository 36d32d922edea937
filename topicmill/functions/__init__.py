"""Column expressions for text, label lines, class scores and time."""
