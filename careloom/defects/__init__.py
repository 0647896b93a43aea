"""Test a check suite at full scale by injecting, tracing, diagnosing and rolling back known defects."""
