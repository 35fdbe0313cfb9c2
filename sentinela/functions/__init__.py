"""Column expressions built only from Spark's built-in functions.

Every helper takes and returns a ``Column``, so the work stays inside the JVM
and inside whole-stage code generation; none of them evaluates Python per row.
"""
