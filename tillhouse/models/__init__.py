"""Models trained on warehouse data.

A trained model is saved as small tables and applied with column expressions, so scoring new
data needs neither MLlib nor the training run.
"""
