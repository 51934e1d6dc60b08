"""DataFrame operators of the cash-flow model, each ``DataFrame -> DataFrame``."""
