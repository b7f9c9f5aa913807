"""Data products built from the operators: silver tables, gold tables, reports and jobs."""
