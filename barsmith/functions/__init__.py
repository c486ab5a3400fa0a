"""Column expressions: scalar predicates and arithmetic, UTC calendars and rolling statistics."""
