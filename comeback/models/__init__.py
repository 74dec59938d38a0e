"""Repurchase classifiers and the experiments that evaluate and explain them."""
