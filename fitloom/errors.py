"""Exceptions for data errors. Invalid arguments raise a plain ``ValueError`` instead."""


class InvalidInputError(ValueError):
    """The input violates a job constraint, such as an invalid row in strict mode or a duplicate key."""


class EmptyInputError(InvalidInputError):
    """The input has no valid rows, and the job requires at least one."""


class ModelTooLargeError(ValueError):
    """A model that every task must hold is beyond the size bound."""


class DivergedError(ArithmeticError):
    """Training diverged to a non-finite cost."""
