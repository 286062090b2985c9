"""Models trained on the fact table and analyst review decisions."""
