"""Custom exceptions raised by firmlake jobs."""


class MissingInput(RuntimeError):
    """Raised when an input is missing or empty, to avoid overwriting valid results with empty output."""


class LayerFailed(RuntimeError):
    """Raised when a lake layer is incomplete and its downstream layers were skipped."""
