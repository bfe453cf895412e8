"""Column expressions. Arguments that name a column also accept a SQL expression."""
