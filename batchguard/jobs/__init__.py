"""Batch jobs that process inputs and write their outputs to caller-specified directories."""
