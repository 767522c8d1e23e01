"""Models trained on historical offers: scoring, imputation, forecasting and segmentation."""
