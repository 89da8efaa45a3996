"""Regression and classification.

A learner trains all fits of a ``TrainingSet`` (a holdout split, cross-validation folds or learning curve steps) in
shared scans of the data, so model comparison and tuning need few more Spark jobs than a single fit.
"""
