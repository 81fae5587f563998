"""Fare and rating models, with features built in Spark SQL and training done in MLlib."""
