"""Legal entity consolidation: currency translation, monthly close and sensitivity analysis."""
