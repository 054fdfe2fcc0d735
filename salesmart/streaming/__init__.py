"""Streaming jobs that keep tables up to date. Input may include late, out-of-order and duplicate rows."""
