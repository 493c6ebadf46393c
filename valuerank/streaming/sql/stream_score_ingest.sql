SELECT * EXCLUDE (is_valid) FROM $winning_scores WHERE is_valid
