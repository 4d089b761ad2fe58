"""The role classifier and the salary model: splits, features, training, metrics and scoring."""
