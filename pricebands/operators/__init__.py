"""DataFrame operators over named columns."""
