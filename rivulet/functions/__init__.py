"""Column-expression helpers: numbers, text, dates, units. All run inside whole-stage codegen."""
