"""Row-wise expressions, built as Spark SQL strings for ``selectExpr`` and ``expr``.

Wide tables need thousands of expressions. A SQL string takes one JVM call per column, whereas the
``Column`` API takes several calls per operator.
"""
