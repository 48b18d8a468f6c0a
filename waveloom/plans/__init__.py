"""Multi-step pipelines for building panels, assembling sources, updating stored panels and converting archives."""
