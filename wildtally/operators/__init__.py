"""Distributed operators that Spark lacks: spatial joins, connected components, exact medians and more."""


class ConvergenceError(ArithmeticError):
    """Raised when an iterative algorithm fails to converge to the required tolerance."""
