"""Capital projects: capex, debt service coverage, valuation, returns and investment decisions."""
