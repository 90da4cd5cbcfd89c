"""Spec-driven jobs that orchestrate the operators for a source and publish the results."""
