"""Apply corrections, updates and late-arriving data to stored tables without a full rebuild."""
