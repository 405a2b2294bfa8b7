"""Column expressions: calendar, clock, text, and readers of loosely typed request fields.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation with no Python in the data path.
"""
