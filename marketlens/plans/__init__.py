"""Logical plans: staging, marts, BI metrics and analyses over DataFrames."""
