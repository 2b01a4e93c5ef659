"""Machine learning jobs for imputation, risk scoring and forecasting."""
