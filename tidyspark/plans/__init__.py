"""Ready-made pipelines for each kind of business data, built from the
operators: admissions, layoffs, ledger, retail, social media and the store
sales forecast."""
