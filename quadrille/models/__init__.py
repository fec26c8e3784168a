"""Models fitted on DataFrames. Only model parameters are collected from the executors."""
