"""General-purpose DataFrame operators that handle data skew, so a hot key cannot overload a task."""
