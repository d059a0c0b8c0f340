"""Defect classifier: feature table, time-ordered split, SMOTE, random forest."""
