"""The taxi pipeline: layers, reports, checks and jobs composed from the operators."""
