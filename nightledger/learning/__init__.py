"""Models for imputation and forecasting on warehouse data: prices, occupancy, property types and segments."""
