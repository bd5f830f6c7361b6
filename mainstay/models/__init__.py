"""Distributed fitting, scoring and explanation of the logistic and survival models."""
