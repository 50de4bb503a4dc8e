"""Catalogue models for effect estimation, prediction, segmentation and anomaly detection."""
