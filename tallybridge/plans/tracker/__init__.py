"""KPI tracker: company guidance, reported actuals and variance commentary."""
