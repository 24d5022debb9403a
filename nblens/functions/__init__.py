"""Column-to-Column expressions: JSON cells, lines, imports, definitions, comments, dates and paths."""
