"""Fit, save and load fraud classifiers."""

LOGISTIC_REGRESSION = "Logistic Regression"
RANDOM_FOREST = "Random Forest"
GRADIENT_BOOSTING = "Gradient Boosting"

# Ordered from simplest to most complex. This is also the tie-breaking order.
MODEL_NAMES = (LOGISTIC_REGRESSION, RANDOM_FOREST, GRADIENT_BOOSTING)
