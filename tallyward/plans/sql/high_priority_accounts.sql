SELECT * FROM $priority_scores WHERE score >= 3
