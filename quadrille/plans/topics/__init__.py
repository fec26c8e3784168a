"""Text features and topic classifiers for discussion posts."""
