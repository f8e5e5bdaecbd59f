"""Prediction and segmentation models, using Spark SQL for features and MLlib for training."""
