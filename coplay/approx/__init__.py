"""Approximate operators that trade a small, documented error for a much lower compute cost."""
