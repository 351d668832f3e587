"""Non-retryable job errors. Rerunning with the same input fails again."""


class InputValidationError(ValueError):
    """Base class for input errors raised before the raw table or the model is modified."""


class InvalidScopeError(InputValidationError):
    """A date is malformed, a bound is inverted or the page size is out of range."""


class MalformedResponseError(InputValidationError):
    """A feed response cannot be parsed or contains a feature with missing required fields."""


class MissingRequiredFieldError(InputValidationError):
    """A row has a null in a required column."""


class UnsafeSchemaChangeError(InputValidationError):
    """A schema change could cause data loss or break existing readers."""


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge within its iteration limit."""
