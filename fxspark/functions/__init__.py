"""Column-expression helpers shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage generated code; nothing calls back into Python per row.
"""
