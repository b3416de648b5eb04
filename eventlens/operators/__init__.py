"""Generic DataFrame operators: relational, ordering, windows, layout and user functions."""
