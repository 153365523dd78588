"""Models fitted to exam results: subject difficulty, backlog risk, forecasting and imputation."""
