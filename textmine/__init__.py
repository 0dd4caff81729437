"""Spark-native text mining for news corpora."""
