"""Relational work on the gym tables: schedules, staff, catalogue reads and table changes."""
