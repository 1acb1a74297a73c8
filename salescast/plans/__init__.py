"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads its input tables with declared schemas, builds one lazy
DataFrame plan from the operators and returns it; jobs that maintain stores
also write them. Nothing is collected to the driver.
"""
