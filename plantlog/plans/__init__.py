"""Jobs over a historian database: each reads the tables it needs and runs an operator chain."""
