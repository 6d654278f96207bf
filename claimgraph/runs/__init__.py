"""Write, read and report on the records of load runs and their batches."""
