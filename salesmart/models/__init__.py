"""Models for imputation and prediction."""
