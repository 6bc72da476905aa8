"""End-to-end plans that chain the operators in their required order."""
