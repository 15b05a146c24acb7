"""Spark models for customer data: imputation, record matching, segmentation, anomaly detection."""
