"""Column expressions: permissive value parsers, UTC calendar arithmetic and epidemic measures."""
