"""Batch jobs that write to the landing zone and the warehouse.

Every job takes the current date as a parameter and is safe to rerun after an interruption at any
step. Scheduling is left to the orchestrator that launches the Spark applications.
"""
