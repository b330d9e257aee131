"""DataFrame -> DataFrame operators of the batch and intraday models."""
