"""K-Means on scaled customer features: training, cluster assignment, scoring and model selection.

A *point* is a customer's three features under one scaling candidate. A *model* is a candidate and
a number of clusters k. A *fit* is a model trained from one random state.
"""
