"""Preparing text collections for language-model training: scoring, deduplication,
decontamination, mixing, archiving and token output, each as a Spark job."""
