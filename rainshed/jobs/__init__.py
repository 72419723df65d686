"""Batch entry points. Each reads ``Inputs``, publishes atomically to a ``Store``, and is safe to rerun."""
