"""Distributed training, persistence and scoring for LambdaMART, which Spark MLlib lacks."""
