"""Column-level building blocks: every function here returns a native Spark ``Column``.

They stay inside whole-stage code generation; none of them runs Python per row.
"""
