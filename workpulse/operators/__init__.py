"""DataFrame operators: relational building blocks, stock reports, rules and sketches."""
