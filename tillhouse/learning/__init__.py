"""Customer segmentation and forecasting with MLlib."""
